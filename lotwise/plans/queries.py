"""Standard reports over a landed feed: one function of ``(spark, tables_dir)`` per report.

``tables_dir`` holds the landed tables ``event_messages``, ``result_messages``,
``feed_lines`` and ``lot_layout`` as Parquet.  Reports that look at the lot
"now" use the end of the reporting period as their instant, and minute
ticks are generated inside the period.  The period is a keyword argument
with the feed's default.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.config import (
    PARKING_UPDATED, VEHICLE_ENTERED, VEHICLE_EXITING, VEHICLE_MOVING, VEHICLE_PARKED,
)
from lotwise.operators import audit, board, events as ev, lifecycle as lc, reports, results, visits
from lotwise.functions.columns import instant, plate_form
from lotwise.session import checkpoint_root
from lotwise.sources.topics import read_table

# The feed's reporting period: 28 days of March 2025, UTC.
PERIOD_START = "2025-03-01 00:00:00"
PERIOD_END = "2025-03-29 00:00:00"
TICK_SECONDS = 60


def _ts(text: str):
    return instant(text)


# ---------------------------------------------------------------- inputs

def event_envelope(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "event_messages")


def result_envelope(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "result_messages")


def layout(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "lot_layout")


def lifecycle_input(spark: SparkSession, d: str, until: str | None = None,
                    *, keep_ignored: bool = False) -> DataFrame:
    """Lifecycle rows of the landed event topic; copies are removed inside the scan.

    The scan reads the decoded events twice (rows and per-chunk summary)
    through the same shuffle, which adaptive execution reuses, so the JSON
    is decoded once.
    """
    env = event_envelope(spark, d)
    valid = ev.valid_events(env, dedupe=False).select(*lc.SCAN_COLUMNS)
    if until is not None:
        valid = valid.filter(F.col("event_time") <= _ts(until))
    return lc.lifecycle_rows(valid, hot=lc.hot_plates(env), keep_ignored=keep_ignored, tasks=lc.scan_tasks(env))


def exits(spark: SparkSession, d: str) -> DataFrame:
    return lifecycle_input(spark, d).filter(F.col("action") == VEHICLE_EXITING)


def valid_result_rows(spark: SparkSession, d: str) -> DataFrame:
    return results.valid_results(results.conformed_rows(result_envelope(spark, d)))


def board_input(spark: SparkSession, d: str) -> DataFrame:
    """Valid result rows for the location scans, narrowed to the columns they read."""
    return valid_result_rows(spark, d).select(*board.BOARD_COLUMNS)


def _sessions(spark, d, as_of):
    return board.slot_sessions(board_input(spark, d), as_of)


def _fees(spark, d, as_of):
    return board.live_fees(_sessions(spark, d, as_of), as_of)


def _scratch(spark: SparkSession, name: str) -> str:
    """A fresh folder for a report that writes and reads back, below the session's checkpoint root."""
    root = checkpoint_root(spark)
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


# ---------------------------------------------------------------- events

def decode_events(spark, d):
    return ev.decode_events(event_envelope(spark, d))


def valid_events(spark, d):
    return ev.valid_events(event_envelope(spark, d))


def feed_line_events(spark, d):
    return ev.feed_line_events(read_table(spark, d, "feed_lines"))


def publish_event_messages(spark, d):
    from lotwise.streaming.publish import event_messages_from_feed, land_messages
    msgs = event_messages_from_feed(feed_line_events(spark, d))
    path = _scratch(spark, "published-events")
    land_messages(msgs, path, topic="parking-events")
    return spark.read.parquet(path).select("key", "value")


# ---------------------------------------------------------------- lifecycle

def vehicle_lifecycle(spark, d):
    return lifecycle_input(spark, d).select(*lc.LIFECYCLE_COLUMNS)


def vehicle_entries(spark, d):
    return lc.rows_for_action(lifecycle_input(spark, d), VEHICLE_ENTERED)


def parking_starts(spark, d):
    return lc.rows_for_action(lifecycle_input(spark, d), VEHICLE_PARKED)


def parking_updates(spark, d):
    return lc.rows_for_action(lifecycle_input(spark, d), PARKING_UPDATED)


def vehicle_moves(spark, d):
    return lc.rows_for_action(lifecycle_input(spark, d), VEHICLE_MOVING)


def exit_charges(spark, d):
    return lc.rows_for_action(lifecycle_input(spark, d), VEHICLE_EXITING)


def vehicle_state(spark, d, as_of: str = PERIOD_END):
    return visits.vehicle_state(lifecycle_input(spark, d, as_of))


def stale_vehicle_state(spark, d, as_of: str = PERIOD_END):
    return visits.stale_vehicle_state(vehicle_state(spark, d, as_of), as_of, 24.0)


def visit_summaries(spark, d):
    return visits.visit_summaries(lifecycle_input(spark, d), tasks=lc.scan_tasks(event_envelope(spark, d)))


def slot_utilisation(spark, d, since: str = PERIOD_START, until: str = PERIOD_END):
    return reports.slot_utilisation(lifecycle_input(spark, d), layout(spark, d), since, until)


def ignored_events(spark, d):
    return visits.ignored_events(lifecycle_input(spark, d, keep_ignored=True))


def slot_changes(spark, d):
    return visits.slot_changes(lifecycle_input(spark, d))


def plate_activity(spark, d):
    return visits.plate_activity(lifecycle_input(spark, d, keep_ignored=True))


def daily_revenue(spark, d):
    return reports.daily_revenue(exits(spark, d))


def revenue_by_zone(spark, d):
    return reports.revenue_by_zone(exits(spark, d), layout(spark, d))


def top_plates_by_charges(spark, d):
    return reports.top_plates_by_charges(exits(spark, d), 10)


def hourly_revenue_profile(spark, d):
    return reports.hourly_revenue_profile(exits(spark, d))


def billed_blocks_histogram(spark, d):
    return reports.billed_blocks_histogram(exits(spark, d))


def plate_format_issues(spark, d):
    return reports.plate_format_issues(valid_events(spark, d))


def plate_aliases(spark, d):
    return reports.plate_aliases(valid_events(spark, d))


def daily_distinct_plates_approx(spark, d):
    return reports.daily_distinct_plates_approx(valid_events(spark, d))


def visit_duration_quantiles_approx(spark, d):
    return reports.visit_duration_quantiles_approx(exits(spark, d))


def arrival_lag_quantiles_approx(spark, d):
    return reports.arrival_lag_quantiles_approx(ev.valid_events(event_envelope(spark, d), with_arrival=True))


# ---------------------------------------------------------------- audits

def recorded_results(spark: SparkSession, d: str) -> DataFrame:
    """Valid rows of the results recorded from the visits of the event feed."""
    return results.valid_results(results.conformed_rows(read_table(spark, d, "event_results"))).select(*board.BOARD_COLUMNS)


def board_drift(spark, d):
    env = event_envelope(spark, d)
    return audit.board_drift(lifecycle_input(spark, d), recorded_results(spark, d), hot=lc.hot_plates(env), tasks=lc.scan_tasks(env))


def exit_billing_audit(spark, d, as_of: str = PERIOD_END):
    return audit.exit_billing_audit(exits(spark, d), board.exit_receipts_rows(recorded_results(spark, d), as_of), as_of)


def merged_plate_bills(spark, d):
    env = event_envelope(spark, d)
    events, hot, tasks = ev.valid_events(env, dedupe=False).select(*lc.SCAN_COLUMNS), lc.hot_plates(env), lc.scan_tasks(env)
    form = plate_form(F.col(lc.PLATE))
    merged = lc.lifecycle_rows(events.withColumn(lc.PLATE, form), hot=hot.select(form.alias(lc.PLATE)).distinct(), tasks=tasks)
    return audit.merged_plate_bills(events, lc.lifecycle_rows(events, hot=hot, tasks=tasks), merged)


# ---------------------------------------------------------------- results and boards

def conform_results(spark, d):
    return results.conform_results(result_envelope(spark, d))


def clean_plates(spark, d):
    return results.clean_plates(results.conformed_rows(result_envelope(spark, d)))


def parse_result_time(spark, d):
    return results.parse_result_time(results.conformed_rows(result_envelope(spark, d)))


def valid_results(spark, d):
    return valid_result_rows(spark, d)


def slot_sessions(spark, d, as_of: str = PERIOD_END):
    return _sessions(spark, d, as_of)


def slot_map(spark, d, as_of: str = PERIOD_END):
    return board.slot_map(valid_result_rows(spark, d), as_of)


def vehicle_directory(spark, d, as_of: str = PERIOD_END):
    return board.vehicle_directory(valid_result_rows(spark, d), as_of)


def live_fees(spark, d, as_of: str = PERIOD_END):
    return _fees(spark, d, as_of)


def exit_receipts(spark, d, as_of: str = PERIOD_END):
    return board.exit_receipts(board_input(spark, d), as_of)


def bill_reconciliation(spark, d, as_of: str = PERIOD_END):
    return board.bill_reconciliation(board_input(spark, d), as_of)


def messages_processed(spark, d, as_of: str = PERIOD_END):
    return board.messages_processed(valid_result_rows(spark, d), as_of)


def activity_log(spark, d, as_of: str = PERIOD_END):
    return board.activity_log(board_input(spark, d), as_of)


def slot_turnover(spark, d, as_of: str = PERIOD_END):
    return board.slot_turnover(board_input(spark, d), as_of)


def duration_labels(spark, d, as_of: str = PERIOD_END):
    return reports.duration_labels(_fees(spark, d, as_of))


def money_labels(spark, d, as_of: str = PERIOD_END):
    return reports.money_labels(_fees(spark, d, as_of))


def lot_grid(spark, d, as_of: str = PERIOD_END):
    return reports.lot_grid(layout(spark, d), _fees(spark, d, as_of))


def free_slots(spark, d, as_of: str = PERIOD_END):
    return reports.free_slots(layout(spark, d), _sessions(spark, d, as_of))


def occupancy(spark, d, as_of: str = PERIOD_END):
    return reports.occupancy(layout(spark, d), _sessions(spark, d, as_of))


def floor_occupancy(spark, d, as_of: str = PERIOD_END):
    return reports.floor_occupancy(layout(spark, d), _sessions(spark, d, as_of))


def reported_revenue(spark, d, as_of: str = PERIOD_END):
    return reports.reported_revenue(slot_map(spark, d, as_of))


def live_revenue(spark, d, as_of: str = PERIOD_END):
    return reports.live_revenue(_fees(spark, d, as_of))


def lot_statistics(spark, d, as_of: str = PERIOD_END):
    valid = board_input(spark, d)
    sessions = board.slot_sessions(valid, as_of)
    return reports.lot_statistics(layout(spark, d), sessions, board.live_fees(sessions, as_of),
                                  board.messages_processed(valid, as_of))


def occupied_table(spark, d, as_of: str = PERIOD_END):
    return reports.occupied_table(slot_map(spark, d, as_of))


def parked_table(spark, d, as_of: str = PERIOD_END):
    return reports.parked_table(_fees(spark, d, as_of))


def slot_labels(spark, d, as_of: str = PERIOD_END):
    return reports.slot_labels(layout(spark, d), slot_map(spark, d, as_of))


def hourly_occupancy(spark, d, since: str = PERIOD_START, until: str = PERIOD_END):
    scanned = board.location_scan(board.acting_rows(board_input(spark, d), until))
    return reports.hourly_occupancy(scanned, layout(spark, d), reports.hour_grid(spark, since, until), since, until)


def full_lot_alerts(spark, d, as_of: str = PERIOD_END):
    scanned = board.location_scan(board.acting_rows(board_input(spark, d), as_of))
    return reports.full_lot_alerts(scanned, layout(spark, d))

