"""Audits over hot plates, exports of awkward texts, and tables that a rerun replaces. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import random

from conftest import BASE, envelope
from lotwise.operators import audit, lifecycle as lc, reports
from lotwise.operators.events import valid_events
from pyspark.sql import functions as F


def _events(spark, rows: int):
    pick = random.Random(8)
    return valid_events(envelope(spark, [
        (pick.choice(["29A-1", "29A-2", "30B-3"]), pick.choice(["ENTERING", "PARKED", "PARKED", "PARKED", "MOVING", "EXITING"]),
         pick.randrange(0, 400_000, 50), pick.choice(["A1", "A2"])) for _ in range(rows)]))


def test_drift_does_not_depend_on_chunks(spark):
    events = _events(spark, 400)
    at = F.timestamp_seconds(F.lit(BASE) + F.col("id") * 1000)
    reported = spark.range(400).select(
        F.element_at(F.array(F.lit("29A-1"), F.lit("29A-2"), F.lit("none")), (F.col("id") % 3 + 1).cast("int")).alias("license_plate"),
        at.alias("result_time"), F.lit("A1").alias("location"), F.lit("parking_updated").alias("action"), F.lit(True).alias("applies"),
        (F.col("id") % 5 * 10000).alias("total_cost"))
    hot = spark.createDataFrame([("29A-1",), ("30B-3",)], "license_plate string")
    whole = audit.board_drift(lc.lifecycle_rows(events), reported).collect()
    split = audit.board_drift(lc.lifecycle_rows(events, hot=hot), reported, hot=hot, chunk_seconds=7200).collect()
    assert whole == split and whole[0].reports == 400 and 133 <= whole[0].unmatched < 400


def test_utilisation_counts_every_second(spark):
    layout = spark.createDataFrame([("A1",), ("A2",), ("A3",)], "location string")
    rows = lc.lifecycle_rows(_events(spark, 150))
    since, until = BASE + 20_000, BASE + 350_000
    holds = [(r.location, int(r.a), int(r.b) if r.b is not None else until) for r in rows.where(
        "action IN ('vehicle_parked', 'parking_updated')").select(
        "location", F.unix_seconds("event_time").alias("a"), F.unix_seconds("_next_t").alias("b")).collect()]
    expected = {}
    for slot in ("A1", "A2", "A3"):
        # All times are multiples of 50 seconds.
        held = [sum(a <= t < b for place, a, b in holds if place == slot) for t in range(since, until, 50)]
        expected[slot] = (50 * sum(h > 0 for h in held), 50 * sum(h > 1 for h in held), 50 * sum(held), max(held))
    edges = [dt.datetime.fromtimestamp(t, dt.timezone.utc) for t in (since, until)]
    got = {r[0]: tuple(r)[1:5] for r in reports.slot_utilisation(rows, layout, *edges).collect()}
    assert got == expected and got["A3"] == (0, 0, 0, 0)
