"""The state machine: worked cases, a random comparison with the row-by-row model, and chunking."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import BASE, envelope
from sequential_model import run_lifecycle
from lotwise.operators.events import valid_events
from lotwise.operators.lifecycle import hot_plates, lifecycle_rows, LIFECYCLE_COLUMNS, scan_tasks

STATUS = {"E": "ENTERING", "P": "PARKED", "M": "MOVING", "X": "EXITING", "U": "UNKNOWN"}
SHORT = {"vehicle_entered": "entered", "vehicle_parked": "parked", "parking_updated": "updated",
         "vehicle_moving": "moving", "vehicle_exiting": "exiting"}


def run(spark, spec, *, chunked=False, location="A1"):
    """Lifecycle of one plate from a spec like 'E@0 P@60'; returns ['entered 0/0', ...]."""
    events = []
    for tok in spec.split():
        s, sec = tok.split("@")
        events.append(("29A-12345", STATUS[s], int(sec), location))
    env = envelope(spark, events)
    valid = valid_events(env, dedupe=False)
    hot = valid.select("license_plate").distinct() if chunked else None
    rows = lifecycle_rows(valid, hot=hot, chunk_seconds=300).orderBy("event_time", "offset").collect()
    return [f"{SHORT[r.action]} {round(r.parked_duration_minutes * 60)}/{r.parked_blocks}" for r in rows]


CASES = {
    "E@0 P@60 P@360 P@960 M@1300 X@1320":
        ["entered 0/0", "parked 0/1", "updated 300/1", "updated 900/2", "moving 1240/2", "exiting 1260/3"],
    "P@0 P@600 P@601": ["parked 0/1", "updated 600/1", "updated 601/2"],
    "E@0 X@30": ["entered 0/0", "exiting 0/0"],
    "M@0 X@10": [],
    "E@0 E@10 P@20 E@30 P@40": ["entered 0/0", "parked 0/1", "updated 20/1"],
    "P@0 P@0 X@0": ["parked 0/1", "updated 0/0", "exiting 0/0"],
    "P@0 M@1800 P@1860 X@1920": ["parked 0/1", "moving 1800/1", "parked 0/1", "exiting 60/1"],
    "E@0 M@10 X@20": ["entered 0/0", "moving 0/0", "exiting 0/0"],
    "P@0 X@700 X@710 E@800 P@810 X@900":
        ["parked 0/1", "exiting 700/2", "entered 0/0", "parked 0/1", "exiting 90/1"],
    "P@0 U@10 P@20": ["parked 0/1", "updated 20/1"],
    "P@0 M@100 E@5000 P@5010": ["parked 0/1", "moving 100/1", "parked 0/1"],
}


def test_worked_cases(spark):
    for spec, expected in CASES.items():
        assert run(spark, spec) == expected, spec


def test_worked_cases_chunked(spark):
    # Five-minute chunks split most cases across chunk boundaries.
    for spec, expected in CASES.items():
        assert run(spark, spec, chunked=True) == expected, spec


def test_copies_of_a_message_count_once(spark):
    events = [("29A-1", "PARKED", 0, "A1"), ("29A-1", "EXITING", 700, "A1")]
    env = envelope(spark, events)
    doubled = env.unionByName(env)
    rows = lifecycle_rows(valid_events(doubled, dedupe=False)).collect()
    assert sorted(r.action for r in rows) == ["vehicle_exiting", "vehicle_parked"]


def _as_model_input(rows):
    return [dict(partition=r.partition, offset=r.offset, event_time=r.timestamp_unix, license_plate=r.license_plate,
                 location=r.location, status_code=r.status_code) for r in rows]


plates = st.sampled_from(["29A-1", "29A-2", "51LD-08808"])
statuses = st.sampled_from(["ENTERING", "PARKED", "PARKED", "MOVING", "EXITING", "parked", ""])
event = st.tuples(plates, statuses, st.integers(min_value=0, max_value=7200), st.sampled_from(["A1", "B2", "a1"]))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=0, max_size=40))
def test_chunked_scan_matches_row_by_row_model(spark, events):
    env = envelope(spark, events)
    valid = valid_events(env, dedupe=False)
    model = {(d["partition"], d["offset"]): d for d in run_lifecycle(_as_model_input(valid.collect()))}
    for hot in (None, valid.select("license_plate").distinct()):
        got = {(r.partition, r.offset): r for r in
               lifecycle_rows(valid, hot=hot, chunk_seconds=600).select(*LIFECYCLE_COLUMNS).collect()}
        assert set(got) == set(model)
        for k, d in model.items():
            g = got[k]
            assert (g.action, g.parked_blocks, g.total_cost) == (d["action"], d["parked_blocks"], d["total_cost"])
            assert abs(g.parked_duration_minutes - d["parked_duration_minutes"]) < 1e-9


def test_broken_messages_never_reach_the_state_machine(spark):
    # Made-up dirty values for the test: truncated JSON, an array, the text null and a null plate.
    raw = [b'{"license_plate": "29A-1", "location"', b'[{"license_plate": "29A-1"}]', b"null", None,
           json.dumps({"timestamp_unix": BASE, "license_plate": None, "location": "A1",
                       "status_code": "PARKED"}).encode()]
    events = [("29A-1", "PARKED", 0, "A1")] + [("29A-1", "PARKED", 10 + i, "A1", v) for i, v in enumerate(raw)]
    rows = lifecycle_rows(valid_events(envelope(spark, events), dedupe=False)).collect()
    assert [r.action for r in rows] == ["vehicle_parked"]


def test_a_longer_history_is_scanned_by_more_tasks(spark):
    rows = envelope(spark, [(f"29A-{i}", "PARKED", i, "A1") for i in range(60)])
    tasks = scan_tasks(rows, rows=2)
    assert tasks == 30 and scan_tasks(rows, rows=1) == 60
    scanned = lifecycle_rows(valid_events(rows, dedupe=False), hot=hot_plates(rows), tasks=tasks)
    # Small shuffle partitions are not merged, so each task sorts its share of the rows only.
    assert scanned.rdd.getNumPartitions() == tasks and scanned.count() == 60
