"""Column functions: times, plates, labels and decoding edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from conftest import envelope
from lotwise.functions.columns import (
    EVENT_FIELDS_SCHEMA, RESULT_FIELDS_SCHEMA, clean_plate, event_time, parse_result_timestamp, with_json_object,
)
from lotwise.functions.labels import duration_label, grouped_digits, one_decimal
from lotwise.operators.events import rejected_events, valid_events
from lotwise.operators.results import conform_results


def _one(spark, col, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_event_time_rule(spark):
    rows = [(None, "2024-01-01 00:00:00"), (1704067200, "junk"), (1704067200000, "2024-01-01 07:00:00"),
            (None, "2024-01-01 7:00:00"), (None, "not a time"), (5, None)]
    got = _one(spark, event_time(F.col("u"), F.col("s")), rows, "u bigint, s string")
    assert got == [dt.datetime(2023, 12, 31, 17), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), None, None,
                   None]


def test_result_time_shapes(spark):
    rows = [("2025-11-12T11:33:33.000+07:00",), ("2025-03-15T21:07:46.000Z",), ("2025-03-07 23:40:18",),
            ("2025-03-07T23:40:18",), ("not a time",), (None,)]
    got = _one(spark, parse_result_timestamp(F.col("s")), rows, "s string")
    assert got == [dt.datetime(2025, 11, 12, 4, 33, 33), dt.datetime(2025, 3, 15, 21, 7, 46),
                   dt.datetime(2025, 3, 7, 16, 40, 18), dt.datetime(2025, 3, 7, 16, 40, 18), None, None]


def test_plate_repair(spark):
    rows = [("('30B-55555',)",), ("30B-55555",), ("(30B-55555,)",), ("",), ('("51LD-08808",)',), (" 30B-1 ",)]
    got = _one(spark, clean_plate(F.col("s")), rows, "s string")
    assert got == ["30B-55555", "30B-55555", "30B-55555", "", "51LD-08808", " 30B-1 "]


def test_labels(spark):
    got = _one(spark, duration_label(F.col("m")), [(15.5,), (59.6,), (60.0,), (119.6,)], "m double")
    assert got == ["16 phút", "60 phút", "1h 0 phút", "1h 60 phút"]
    assert _one(spark, grouped_digits(F.col("c"), "."), [(1230000,), (0,), (-5000,)], "c bigint") == [
        "1.230.000", "0", "-5.000"]
    assert _one(spark, grouped_digits(F.col("c"), ","), [(1230000,)], "c bigint") == ["1,230,000"]
    values = [0.25, 4.7333, 0.15, 0.35, 2.675, 1.05]
    assert _one(spark, one_decimal(F.col("m")), [(v,) for v in values], "m double") == ["%.1f" % v for v in values]


def test_rejected_reasons_partition_the_feed(spark):
    # Made-up broken messages for the test.
    events = [("29A-1", "PARKED", 0, "A1"),
              ("29A-1", "PARKED", 1, "A1", None),
              ("29A-1", "PARKED", 2, "A1", b"\xff\xfe junk"),
              ("29A-1", "PARKED", 3, "A1", b'{"license_plate": "29A-1", "location": "A1"}'),
              ("29A-1", "PARKED", 4, "A1",
               b'{"license_plate": "29A-1", "location": "A1", "status_code": "P", "timestamp": "x"}')]
    got = sorted((r.offset, r.reason, r.raw) for r in rejected_events(envelope(spark, events)).collect())
    assert [(o, reason) for o, reason, _ in got] == [(1, "null_value"), (2, "bad_json"), (3, "missing_field"),
                                                     (4, "no_time")]
    assert got[1][2] == "�� junk"


def test_only_one_strict_json_object_is_read(spark):
    good = ['{"license_plate": "A"}', ' {"license_plate": "A", "timestamp_unix": "5"} ', "{}", '{"a": {"license_plate": "end"}}']
    bad = ['{"license_plate": "A"} junk', '{"license_plate": "A"}]', '{"license_plate": "A"}] junk', "{'license_plate': 'A'}", "[]",
           "[{}]", "null", "", " ", "1", '{"a": 1', '{"a": [1', '{"a": "b', "{}, {}", "{},", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "i int, t string")
    for schema in (EVENT_FIELDS_SCHEMA, RESULT_FIELDS_SCHEMA, MapType(StringType(), StringType())):
        found = with_json_object(rows, F.col("t"), schema, "f").orderBy("i").collect()
        assert [r.f is not None for r in found] == [True] * len(good) + [False] * len(bad)
        assert [None if r.f == {} else r.f["license_plate"] for r in found[:3]] == ["A", "A", None]


def test_messages_are_parsed_once(spark):
    feed = envelope(spark, [("29A-1", "PARKED", 0, "A1")])
    for df in (valid_events(feed), conform_results(feed), rejected_events(feed)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") == 1
