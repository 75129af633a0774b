"""Ended visits and restored vehicle state, against row-by-row models, on made-up feeds cut into batches at random."""

from __future__ import annotations

import json
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import BASE
from lotwise.sources.topics import read_topic_files
from lotwise.streaming.publish import event_messages_from_feed, land_messages
from lotwise.streaming.visit_stream import start_visit_job
from sequential_model import ended_visits

DAY = 86400
SINCE, UNTIL = "2024-01-01 00:00:00", "2024-01-06 00:00:00"


def _feed(seed: int) -> list[dict]:
    pick, events = random.Random(seed), []
    for offset in range(120):
        t = BASE + pick.randrange(5 * DAY) // 1800 * 1800  # half hours, so that seconds tie and days end exactly
        late = pick.choice([0, 0, 0, 1, 300, 20000, 43200, 43201, 90000])
        events.append({"partition": offset % 3, "offset": offset, "event_time": t, "arrival": t + late,
                       "license_plate": f"29A-{pick.randrange(4)}", "location": f"A{pick.randrange(1, 9)}",
                       "status_code": pick.choice(["ENTERING", "PARKED", "PARKED", "MOVING", "EXITING"])})
    return sorted(events, key=lambda e: (e["arrival"], e["partition"], e["offset"]))


def _messages(spark, events: list[dict]):
    rows = [(json.dumps({"timestamp_unix": e["event_time"], **{k: e[k] for k in ("license_plate", "location", "status_code")}}),
             e["partition"], e["offset"], e["arrival"]) for e in events]
    return spark.createDataFrame(rows, "v string, partition int, offset long, sent long").select(
        F.lit(None).cast("binary").alias("key"), F.encode("v", "UTF-8").alias("value"), F.lit("parking-events").alias("topic"),
        "partition", "offset", F.timestamp_seconds("sent").alias("timestamp"), F.lit(0).alias("timestampType"))


def _run(spark, root: str, events: list[dict], cuts: list[int], start) -> None:
    """Write the events in parts, and start the job anew after each; two late messages without a value end the feed."""
    end = spark.createDataFrame([(None, None, "control", 0, -1, None, 0)], _messages(spark, events[:1]).schema).withColumn(
        "timestamp", F.timestamp_seconds(F.lit(BASE + 9 * DAY)))
    parts = [_messages(spark, events[a:b]) for a, b in zip([0, *cuts], [*cuts, len(events)], strict=True)] + [end, end]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{root}/source/{i:03d}")
        assert start(read_topic_files(spark, f"{root}/source/*", stream=True)).awaitTermination(600)


@pytest.mark.parametrize("cuts", [[], [40, 41, 90]])
def test_ended_visits_do_not_depend_on_batches(spark, cuts):
    root, events = tempfile.mkdtemp(prefix="visits-test-"), _feed(5)
    copies = sorted(events + events[10:20], key=lambda e: e["arrival"])
    _run(spark, root, copies, cuts, lambda stream: start_visit_job(
        stream, checkpoint=f"{root}/checkpoint", table_path=f"{root}/visits", available_now=True))
    found = spark.read.parquet(f"{root}/visits").withColumns(
        {c: F.unix_seconds(c) for c in ("opened_at", "last_seen_at", "ended_at")}).collect()
    expected = ended_visits(events)
    assert sorted(map(tuple, found)) == sorted(expected)
    assert {"exited", "expired"} == {v[6] for v in expected}


@pytest.fixture
def unmerged(spark):
    """Keep shuffle partitions apart, however few rows they hold."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_feed_messages_have_many_writers_and_keep_each_plates_order(spark, unmerged):
    rows = spark.range(600).selectExpr(
        "concat('29A-', id % 50) AS license_plate", "'A1' AS location", "'PARKED' AS status_code", "'' AS timestamp",
        "600 - id AS timestamp_unix", "timestamp_seconds(600 - id) AS event_time", "'feed' AS source_file", "id AS line_no")
    path = tempfile.mkdtemp(prefix="publish-test-") + "/topic"
    messages = event_messages_from_feed(rows, partitions=1)
    assert messages.select(F.spark_partition_id()).distinct().count() > 1
    land_messages(messages, path, topic="parking-events")
    landed = spark.read.parquet(path).selectExpr(
        "CAST(key AS string) AS k", "partition", "offset", "CAST(get_json_object(CAST(value AS string), '$.timestamp_unix') AS int) AS t")
    plates: dict = {}
    for r in landed.orderBy("offset").collect():
        plates.setdefault((r.k, r.partition), []).append(r.t)
    assert len(plates) == 50 and all(len(t) == 12 and t == sorted(t) for t in plates.values())
