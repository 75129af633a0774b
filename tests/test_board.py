"""Slot boards, receipts and lot counts on small hand-made result feeds."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lotwise.operators import board, reports

AS_OF = "2024-01-01 01:00:00"
T0 = dt.datetime(2024, 1, 1)


def _valid(spark, rows):
    """Valid result rows from (plate, action, seconds, location[, minutes, blocks, cost, event_type])."""
    out = []
    for i, r in enumerate(rows):
        plate, action, sec, loc = r[:4]
        minutes, blocks, cost = (r[4], r[5], r[6]) if len(r) > 4 else (0.0, 0, 0)
        etype = r[7] if len(r) > 7 else "vehicle_event"
        out.append((0, i, T0 + dt.timedelta(seconds=sec), plate, loc, "", action, float(minutes), blocks, cost,
                    etype, etype in ("vehicle_event", "timer_event")))
    return spark.createDataFrame(out, "partition int, offset bigint, result_time timestamp, license_plate string, "
                                      "location string, status string, action string, "
                                      "parked_duration_minutes double, parked_blocks int, total_cost bigint, "
                                      "event_type string, applies boolean")


def _layout(spark):
    rows = [(f"{f}{s}", f, s, "vip" if f == "F" else "standard") for f in "ABCDEF" for s in range(1, 11)]
    return spark.createDataFrame(rows, "location string, floor string, slot int, zone string")


def test_empty_lot(spark):
    valid = _valid(spark, [("x", "vehicle_moving", 0, "A1")]).limit(0)
    sessions = board.slot_sessions(valid, AS_OF)
    row = reports.occupancy(_layout(spark), sessions).collect()[0]
    assert (row.total_locations, row.occupied_count, row.available_count) == (60, 0, 60)
    assert reports.live_revenue(board.live_fees(sessions, AS_OF)).collect()[0].total_revenue == 0


def test_entry_then_parking_keeps_the_session_start(spark):
    valid = _valid(spark, [("a", "vehicle_entered", 0, "A1"), ("a", "vehicle_parked", 300, "A1", 0.0, 1, 10000)])
    sessions = board.slot_sessions(valid, "2024-01-01 00:11:40")
    s = sessions.collect()[0]
    assert s.parked_start_time == T0 and s.status == "PARKED"
    assert reports.reported_revenue(board.slot_map(valid, AS_OF)).collect()[0].total_revenue == 10000
    fees = board.live_fees(sessions, "2024-01-01 00:11:40").collect()[0]
    assert fees.total_cost == 20000


def test_receipt_bills_the_occupant_from_the_session_start(spark):
    valid = _valid(spark, [("a", "vehicle_parked", 0, "A1", 0.0, 1, 10000), ("b", "vehicle_entered", 100, "A1"),
                           ("a", "vehicle_exiting", 200, "A1", 3.3, 1, 10000)])
    receipts = board.exit_receipts(valid, AS_OF).collect()
    assert [(r.license_plate, r.final_blocks) for r in receipts] == [("b", 1)]
    assert abs(receipts[0].final_duration_minutes - 100 / 60) < 1e-9
    assert board.slot_sessions(valid, AS_OF).count() == 0
    directory = {r.license_plate for r in board.vehicle_directory(valid, AS_OF).collect()}
    assert directory == {"b"}


def test_drive_through_costs_one_block_on_the_board(spark):
    valid = _valid(spark, [("a", "vehicle_entered", 0, "A1"), ("a", "vehicle_exiting", 30, "A1")])
    r = board.bill_reconciliation(valid, AS_OF).collect()[0]
    assert (r.reported_cost, r.receipt_cost, r.difference, r.same_vehicle) == (0, 10000, 10000, True)


def test_moves_change_nothing_and_count_as_processed(spark):
    valid = _valid(spark, [("a", "vehicle_parked", 0, "A1", 0.0, 1, 10000), ("a", "vehicle_moving", 60, "A1")])
    s = board.slot_map(valid, AS_OF).collect()[0]
    assert s.status == "PARKED"
    assert board.messages_processed(valid, AS_OF).collect()[0].messages_processed == 2


def test_string_order_and_grid_order(spark):
    valid = _valid(spark, [("a", "vehicle_entered", 0, "A2"), ("b", "vehicle_entered", 1, "A10"),
                           ("c", "vehicle_entered", 2, "A1")])
    table = reports.occupied_table(board.slot_map(valid, AS_OF)).orderBy("rank").collect()
    assert [r.location for r in table] == ["A1", "A10", "A2"]
    grid = reports.lot_grid(_layout(spark), board.live_fees(board.slot_sessions(valid, AS_OF), AS_OF))
    first_floor = [r.location for r in grid.orderBy("grid_order").collect()][:10]
    assert first_floor[-1] == "A10"


def test_full_lot_reads_zero_available_and_raises_an_alert(spark):
    rows = [(f"p{i}", "vehicle_entered", i, f"{f}{s}") for i, (f, s) in
            enumerate((f, s) for f in "ABCDEF" for s in range(1, 11))]
    rows.append(("p0", "vehicle_exiting", 100, "A1"))
    valid = _valid(spark, rows)
    occ = reports.occupancy(_layout(spark), board.slot_sessions(valid, "2024-01-01 00:01:00")).collect()[0]
    assert occ.available_count == 0
    scanned = board.location_scan(board.acting_rows(valid, AS_OF), chunk_seconds=30)
    alerts = reports.full_lot_alerts(scanned, _layout(spark)).collect()
    assert [(a.start_time, a.end_time, a.slots) for a in alerts] == [
        (T0 + dt.timedelta(seconds=59), T0 + dt.timedelta(seconds=100), 60)]


def test_chunked_location_scan_matches_single_chunk(spark):
    rows = [("a", "vehicle_parked", 0, "A1", 1.0, 1, 10000), ("a", "periodic_update", 700, "A1", 11.0, 2, 20000),
            ("b", "vehicle_entered", 1500, "A1"), ("a", "vehicle_exiting", 2500, "A1"),
            ("c", "vehicle_exiting", 2600, "A1"), ("c", "parking_updated", 4000, "A1", 5.0, 1, 10000),
            ("d", "vehicle_parked", 4000, "A1", 0.0, 1, 10000, "timer_event")]
    valid = _valid(spark, rows)
    cols = ["offset", "pred", "opens", "session_start", "next_t"]
    one = sorted(board.location_scan(board.acting_rows(valid, AS_OF)).select(*cols).collect())
    many = sorted(board.location_scan(board.acting_rows(valid, AS_OF), chunk_seconds=600).select(*cols).collect())
    assert one == many


def test_seeded_scan_continues_an_earlier_scan(spark):
    rows = [("a", "vehicle_parked", 0, "A1", 1.0, 1, 10000), ("b", "vehicle_entered", 500, "A2"),
            ("a", "periodic_update", 900, "A1", 15.0, 2, 20000), ("c", "vehicle_entered", 1300, "A1"),
            ("c", "vehicle_parked", 1900, "A1", 0.0, 1, 10000), ("a", "vehicle_exiting", 2500, "A1"),
            ("b", "vehicle_exiting", 2600, "A2"), ("d", "parking_updated", 3100, "A2", 5.0, 1, 10000)]
    valid = _valid(spark, rows)
    cols = ["offset", "pred", "opens", "session_start", "next_t"]
    full = board.location_scan(board.acting_rows(valid, AS_OF), chunk_seconds=600)
    base = int(T0.replace(tzinfo=dt.timezone.utc).timestamp()) // 600
    want_all = full.select("_chunk", *cols).collect()
    for k in (1, 2, 3, 4):
        first = base + k
        early = valid.filter(f"result_time < timestamp'2024-01-01' + make_interval(0,0,0,0,0,0,{k * 600})")
        late = valid.subtract(early)
        ends = board.chunk_ends(board.location_scan(board.acting_rows(early, AS_OF), chunk_seconds=600))
        seeded = board.location_scan(board.acting_rows(late, AS_OF), chunk_seconds=600,
                                     seed=board.scan_seed(ends, first))
        want = sorted(tuple(r)[1:] for r in want_all if r._chunk >= first)
        got = sorted(tuple(r) for r in seeded.select(*cols).collect())
        assert got == want, k


_actions = st.sampled_from(["vehicle_entered", "vehicle_parked", "parking_updated", "periodic_update",
                            "vehicle_exiting", "vehicle_moving"])
_row = st.tuples(st.sampled_from(["a", "b", "c"]), _actions, st.integers(0, 3000), st.sampled_from(["A1", "A2"]),
                 st.floats(0, 100), st.integers(0, 9), st.integers(0, 90000),
                 st.sampled_from(["vehicle_event", "timer_event", "heartbeat"]))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_row, max_size=25))
def test_chunked_location_scan_matches_single_chunk_on_random_feeds(spark, rows):
    valid = _valid(spark, rows)
    cols = ["offset", "pred", "opens", "session_start", "next_t"]
    one = sorted(board.location_scan(board.acting_rows(valid, AS_OF)).select(*cols).collect())
    many = sorted(board.location_scan(board.acting_rows(valid, AS_OF), chunk_seconds=300)
                  .select(*cols).collect())
    assert one == many
