"""A plain, row-by-row model of the parking rules, used only to check the Spark operators.

It walks each plate's events in order with a dictionary of state, exactly as
the rules are worded, so the window formulation can be compared with it on
real tables and on generated cases.
"""

from __future__ import annotations

import math
from collections import defaultdict


def _blocks(seconds: float, block_seconds: int = 600) -> int:
    return int(math.ceil(seconds / block_seconds))


def run_lifecycle(events, block_seconds=600, price=10000):
    """events: iterable of dicts with partition, offset, event_time (epoch seconds int),
    license_plate, location, status_code.  Returns result dicts, one per acting event."""
    by_plate = defaultdict(list)
    seen = set()
    for e in events:
        ident = (e["partition"], e["offset"])
        if ident in seen:
            continue
        seen.add(ident)
        by_plate[e["license_plate"]].append(e)
    out = []
    for plate, evs in by_plate.items():
        evs.sort(key=lambda e: (e["event_time"], e["offset"], e["partition"]))
        state = None  # dict(status, start, blocks)
        for e in evs:
            t, s = e["event_time"], e["status_code"]
            row = None
            if s == "ENTERING":
                if state is None:
                    state = {"status": "ENTERING", "start": None, "blocks": 0}
                    row = ("vehicle_entered", 0.0, 0)
            elif s == "PARKED":
                if state is not None and state["status"] == "PARKED":
                    minutes = (t - state["start"]) / 60
                    b = _blocks(t - state["start"], block_seconds)
                    state["blocks"] = b
                    row = ("parking_updated", minutes, b)
                else:
                    state = {"status": "PARKED", "start": t, "blocks": 1}
                    row = ("vehicle_parked", 0.0, 1)
            elif s == "MOVING":
                if state is not None:
                    minutes = (t - state["start"]) / 60 if state["start"] is not None else 0.0
                    state["status"] = "MOVING"
                    row = ("vehicle_moving", minutes, state["blocks"])
            elif s == "EXITING":
                if state is not None:
                    if state["start"] is not None:
                        minutes = (t - state["start"]) / 60
                        b = _blocks(t - state["start"], block_seconds)
                    else:
                        minutes, b = 0.0, 0
                    state = None
                    row = ("vehicle_exiting", minutes, b)
            if row is not None:
                action, minutes, b = row
                out.append({
                    "partition": e["partition"], "offset": e["offset"], "timestamp_unix": t,
                    "license_plate": plate, "location": e["location"], "status": s, "action": action,
                    "parked_duration_minutes": minutes, "parked_blocks": b, "total_cost": b * price,
                })
    return out


def ended_visits(events, idle=86400, lag=43200):
    """events: dicts as above plus ``arrival`` (epoch seconds).  Returns the visits, each ended by its exit or by ``idle``:
    ``(partition, offset, plate, opened, last_seen, ended_at, ended, location, blocks, cost)``."""
    by_plate, out = defaultdict(list), set()
    for e in {(e["partition"], e["offset"]): e for e in events}.values():
        by_plate[e["license_plate"]].append(e)
    for plate, evs in by_plate.items():
        newest, counted = float("-inf"), []
        for e in sorted(evs, key=lambda e: (e["arrival"], e["partition"], e["offset"])):
            if e["event_time"] >= newest and e["arrival"] <= e["event_time"] + lag:
                counted.append(e)
            newest = max(newest, e["event_time"])
        counted.sort(key=lambda e: (e["event_time"], e["offset"], e["partition"]))
        visit: list = []
        for e in counted:
            rows = run_lifecycle(visit + [e])
            last = run_lifecycle(visit)[-1] if visit else None
            if last and e["event_time"] >= last["timestamp_unix"] + idle:
                out.add(_visit(plate, run_lifecycle(visit), last["timestamp_unix"] + idle, "expired"))
                visit, rows = [], run_lifecycle([e])
            if len(rows) > len(visit):
                visit = visit + [e]
                if rows[-1]["action"] == "vehicle_exiting":
                    out.add(_visit(plate, rows, e["event_time"], "exited"))
                    visit = []
        if visit:
            rows = run_lifecycle(visit)
            out.add(_visit(plate, rows, rows[-1]["timestamp_unix"] + idle, "expired"))
    return out


def _visit(plate, rows, at, how):
    a, z = rows[0], rows[-1]
    return (a["partition"], a["offset"], plate, a["timestamp_unix"], z["timestamp_unix"], at, how, z["location"],
            z["parked_blocks"], z["total_cost"])
