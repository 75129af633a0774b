"""Shared fixtures: one local Spark session and builders for small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import json
import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from lotwise.session import build_session

BASE = 1704067200  # 2024-01-01 00:00:00 UTC


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="lotwise-tests", shuffle_partitions=4)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return os.environ["TEST_DATA_DIR"]


def envelope(spark, events, topic="parking-events"):
    """Envelope rows for ``(plate, status, seconds_after_base, location)`` tuples.

    Offsets follow list order in one partition; the send time is the event time.
    A tuple may carry a fifth element: a raw value (bytes or None) used as is.
    """
    rows = []
    for i, e in enumerate(events):
        plate, status, sec, loc = e[:4]
        if len(e) > 4:
            value = e[4]
        else:
            value = json.dumps({"timestamp": "", "timestamp_unix": BASE + sec, "license_plate": plate,
                                "location": loc, "status_code": status}).encode()
        rows.append((plate.encode() if plate else None, value, topic, 0, i,
                     dt.datetime.fromtimestamp(BASE + sec, dt.timezone.utc).replace(tzinfo=None), 0))
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                       "timestamp timestamp, timestampType int")
