"""Slot boards folded from valid result rows.

A board keeps, per location, the last write: an entry puts the plate there
as ENTERING, a parking action (parked, updated, periodic) as PARKED with the
reported fees, and an exit empties the slot whoever holds it.  The live
board also keeps a *session start*: an entry resets it, a parking action
keeps it while the slot is occupied (even by another plate) and otherwise
starts it.  Moves and unknown actions change nothing.

The fold is a scan over each location's rows in view order.  Locations are
few (one lot has 60), so the scan is split into ``(location, day)`` chunks
and the state crossing a chunk boundary (the previous acting row, the
latest session opener, the next row's time) is carried by a small per-chunk
summary, exactly as for plates in :mod:`lotwise.operators.lifecycle`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.config import (
    DEFAULT_TARIFF, ENTERING, PARKED, PARKING_ACTIONS, Tariff, VEHICLE_ENTERED, VEHICLE_EVENT,
    VEHICLE_EXITING,
)
from lotwise.functions.columns import ceil_blocks, instant, local_clock
from lotwise.functions.labels import grouped_digits, one_decimal

ACTING_ACTIONS = (VEHICLE_ENTERED, *PARKING_ACTIONS, VEHICLE_EXITING)
# Columns of acting rows a location scan reads (``_v`` is the view-order key).
SCAN_COLUMNS = ["location", "_v", "action", "license_plate", "result_time", "parked_duration_minutes",
                "parked_blocks", "total_cost"]
# The columns of valid result rows the boards read.
BOARD_COLUMNS = ["partition", "offset", "result_time", "license_plate", "location", "action",
                 "parked_duration_minutes", "parked_blocks", "total_cost", "event_type", "applies"]
SLOT_COLUMNS = ["location", "license_plate", "status", "parked_start_time", "parked_duration_minutes",
                "parked_blocks", "total_cost", "last_update"]
SLOT_MAP_COLUMNS = ["location", "license_plate", "status", "parked_duration_minutes", "parked_blocks",
                    "total_cost"]


def acting_rows(valid: DataFrame, as_of=None) -> DataFrame:
    """Applying rows whose action changes a slot, up to ``as_of`` (inclusive)."""
    rows = valid.filter(F.col("applies") & F.col("action").isin(*ACTING_ACTIONS))
    if as_of is not None:
        rows = rows.filter(F.col("result_time") <= instant(as_of))
    return rows.withColumn("_v", F.struct(
        F.col("result_time").alias("t"), (F.col("event_type") != VEHICLE_EVENT).cast("int").alias("late"),
        F.col("offset").alias("offset"), F.col("partition").alias("partition")))


def _opens(action: Column, pred_action: Column) -> Column:
    """A row opens a session: an entry, or a parking action at an empty slot."""
    empty_before = pred_action.isNull() | (pred_action == VEHICLE_EXITING)
    return (action == VEHICLE_ENTERED) | (action.isin(*PARKING_ACTIONS) & empty_before)


def location_scan(rows: DataFrame, *, chunk_seconds: int = 86400, seed: DataFrame | None = None) -> DataFrame:
    """Per acting row: the previous acting row at the slot, the session start and the next row's time.

    Adds ``pred`` (``struct(v, action, plate)`` of the previous acting row, or
    null), ``opens`` (the row found the slot empty or is an entry),
    ``session_start`` (start of the slot's session as of this row) and
    ``next_t`` (time of the slot's next acting row, or null).

    ``seed`` (from :func:`scan_seed`) carries each slot's state from rows
    that are not rescanned, so a scan can start at a later chunk.
    """
    loc = "location"
    # Each row's reported slot state travels as one struct, so the rows and the
    # per-chunk summary read exactly the same columns and share one shuffle.
    # The fields come back out at the end.
    rows = rows.select(
        loc, "_v", "result_time", "action",
        F.struct(F.col("_v").alias("v"), F.col("action").alias("action"), F.col("license_plate").alias("plate"),
                 F.col("parked_duration_minutes").alias("minutes"), F.col("parked_blocks").alias("blocks"),
                 F.col("total_cost").alias("cost")).alias("_me"),
        F.struct(F.col("_v").alias("v"), F.col("action").alias("action"),
                 F.col("result_time").alias("t")).alias("_row"))
    rows = (rows.withColumn("_chunk", F.floor(F.unix_seconds("result_time") / F.lit(chunk_seconds)).cast("long"))
            .filter(F.col("_chunk").isNotNull() & F.col(loc).isNotNull()))
    w = Window.partitionBy(loc, "_chunk").orderBy("_v")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(loc, "_chunk")
    me = F.col("_me")
    rows = rows.select("*", F.lag(me).over(w).alias("_a_pred"), F.lead("result_time").over(w).alias("_a_next_t"),
                       F.min("_row").over(whole).alias("_first"))
    det = F.col("_a_pred").isNotNull() & _opens(F.col("action"), F.col("_a_pred").getField("action"))
    det = det | (F.col("action") == VEHICLE_ENTERED)
    rows = rows.withColumn("_det_open", det).withColumn(
        "_a_open", F.max(F.when(F.col("_det_open"), F.struct(F.col("_v").alias("v"), F.col("result_time").alias("t"))))
        .over(upto))

    summary = rows.groupBy(loc, "_chunk").agg(
        F.max(me).alias("c_last"),
        F.min("_row").alias("c_first"),
        F.max(F.when(F.col("_det_open"), F.struct(F.col("_v").alias("v"), F.col("result_time").alias("t"))))
        .alias("c_det_open"),
    )
    if seed is not None:
        summary = summary.unionByName(seed, allowMissingColumns=True)
    wb = Window.partitionBy(loc).orderBy("_chunk")
    bb = wb.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select("*", F.max("c_last").over(bb).alias("k_pred"),
                             F.expr(f"lead(c_first.t, 1) IGNORE NULLS OVER (PARTITION BY {loc} ORDER BY _chunk)")
                             .alias("k_next_t"))
    first = F.col("c_first")
    first_opens = _opens(first.getField("action"), F.col("k_pred").getField("action"))
    summary = summary.withColumn("c_open", F.greatest(
        F.col("c_det_open"), F.when(first_opens, F.struct(first.getField("v").alias("v"), first.getField("t").alias("t")))))
    carry = summary.select(loc, "_chunk", "k_pred", "k_next_t", F.max("c_open").over(bb).alias("k_open"))

    rows = rows.join(carry, [loc, "_chunk"], "left")
    is_first = F.col("_a_pred").isNull()
    pred = F.coalesce(F.col("_a_pred"), F.col("k_pred"))
    first_row_opens = _opens(F.col("_first").getField("action"), F.col("k_pred").getField("action"))
    session = F.coalesce(
        F.col("_a_open"),
        F.when(first_row_opens, F.struct(F.col("_first").getField("v").alias("v"),
                                         F.col("_first").getField("t").alias("t"))),
        F.col("k_open"))
    return rows.select(
        *[c for c in rows.columns if not c.startswith(("_a_", "k_", "_det", "_first", "_me", "_row"))],
        F.col("_v.partition").alias("partition"), F.col("_v.offset").alias("offset"),
        F.col("_me.plate").alias("license_plate"), F.col("_me.minutes").alias("parked_duration_minutes"),
        F.col("_me.blocks").alias("parked_blocks"), F.col("_me.cost").alias("total_cost"),
        pred.alias("pred"),
        (F.col("_det_open") | (is_first & first_row_opens)).alias("opens"),
        session.getField("t").alias("session_start"),
        F.coalesce(F.col("_a_next_t"), F.col("k_next_t")).alias("next_t"),
    )


def chunk_ends(scanned: DataFrame) -> DataFrame:
    """Each slot's state at the end of every chunk: its last acting row and session start."""
    end = F.struct(F.col("_v").alias("v"), F.col("action").alias("action"), F.col("license_plate").alias("plate"),
                   F.col("parked_duration_minutes").alias("minutes"), F.col("parked_blocks").alias("blocks"),
                   F.col("total_cost").alias("cost"), F.col("session_start").alias("session_start"))
    return scanned.groupBy("location", "_chunk").agg(F.max(end).alias("end"))


def scan_seed(ends: DataFrame, first_chunk: int) -> DataFrame:
    """Summary rows that stand for every chunk before ``first_chunk`` (from :func:`chunk_ends`)."""
    last = ends.filter(F.col("_chunk") < first_chunk).groupBy("location").agg(F.max("end").alias("end"))
    return last.select(
        "location", F.lit(first_chunk - 1).cast("long").alias("_chunk"),
        F.struct(F.col("end.v").alias("v"), F.col("end.action").alias("action"), F.col("end.plate").alias("plate"),
                 F.col("end.minutes").alias("minutes"), F.col("end.blocks").alias("blocks"),
                 F.col("end.cost").alias("cost")).alias("c_last"),
        F.when(F.col("end.session_start").isNotNull(),
               F.struct(F.col("end.v").alias("v"), F.col("end.session_start").alias("t"))).alias("c_det_open"))


def slot_state(scanned: DataFrame) -> DataFrame:
    """The slot as left by each row (null plate for an exit)."""
    is_entry = F.col("action") == VEHICLE_ENTERED
    occupied = F.col("action") != VEHICLE_EXITING
    zero = F.lit(0)
    return scanned.select(
        "*",
        F.when(occupied, F.when(is_entry, F.lit(ENTERING)).otherwise(F.lit(PARKED))).alias("slot_status"),
        F.when(is_entry, F.lit(0.0)).otherwise(F.col("parked_duration_minutes")).alias("slot_minutes"),
        F.when(is_entry, zero).otherwise(F.col("parked_blocks")).cast("int").alias("slot_blocks"),
        F.when(is_entry, zero.cast("long")).otherwise(F.col("total_cost")).alias("slot_cost"),
    )


def slot_sessions(valid: DataFrame, as_of, *, chunk_seconds: int = 86400) -> DataFrame:
    """The live board: occupant, status, session start and reported fees per occupied location."""
    scanned = slot_state(location_scan(acting_rows(valid, as_of), chunk_seconds=chunk_seconds))
    last = scanned.groupBy("location").agg(F.max_by(F.struct(
        "action", "license_plate", "slot_status", "session_start", "slot_minutes", "slot_blocks", "slot_cost",
        "result_time"), F.col("_v")).alias("s"))
    return sessions_from_last(last)


def sessions_from_last(last: DataFrame) -> DataFrame:
    """Board rows from each slot's last acting row (``location``, struct ``s``); exits leave no row."""
    return last.filter(F.col("s.action") != VEHICLE_EXITING).select(
        "location", F.col("s.license_plate").alias("license_plate"), F.col("s.slot_status").alias("status"),
        F.col("s.session_start").alias("parked_start_time"),
        F.col("s.slot_minutes").alias("parked_duration_minutes"), F.col("s.slot_blocks").alias("parked_blocks"),
        F.col("s.slot_cost").alias("total_cost"), F.col("s.result_time").alias("last_update"))


def slot_map(valid: DataFrame, as_of) -> DataFrame:
    """The direct dashboards' board: the latest acting row per location wins.

    Needs no scan: one ``max_by`` per location, aggregated before the shuffle.
    """
    rows = slot_state(acting_rows(valid, as_of))
    last = rows.groupBy("location").agg(F.max_by(F.struct(
        "action", "license_plate", "slot_status", "slot_minutes", "slot_blocks", "slot_cost"), F.col("_v")).alias("s"))
    return last.filter(F.col("s.action") != VEHICLE_EXITING).select(
        "location", F.col("s.license_plate").alias("license_plate"), F.col("s.slot_status").alias("status"),
        F.col("s.slot_minutes").alias("parked_duration_minutes"), F.col("s.slot_blocks").alias("parked_blocks"),
        F.col("s.slot_cost").alias("total_cost"))


def vehicle_directory(valid: DataFrame, as_of) -> DataFrame:
    """Latest whereabouts per plate; a plate's own exit removes it."""
    rows = slot_state(acting_rows(valid, as_of))
    last = rows.groupBy("license_plate").agg(F.max_by(F.struct(
        "action", "location", "slot_status", "slot_minutes", "slot_blocks", "slot_cost", "result_time"),
        F.col("_v")).alias("s"))
    return last.filter(F.col("s.action") != VEHICLE_EXITING).select(
        "license_plate", F.col("s.location").alias("location"), F.col("s.slot_status").alias("status"),
        F.col("s.slot_minutes").alias("parked_duration_minutes"), F.col("s.slot_blocks").alias("parked_blocks"),
        F.col("s.slot_cost").alias("total_cost"), F.col("s.result_time").alias("last_update"))


def board_fee(start: Column, until: Column, tariff: Tariff) -> tuple[Column, Column, Column]:
    """The board's bill from a session start: minutes, blocks (at least one) and cost."""
    # Result times can carry microseconds (a send-time fallback), so bill exactly.
    seconds = (F.unix_micros(until) - F.unix_micros(start)) / F.lit(1e6)
    minutes = seconds / F.lit(60.0)
    blocks = F.when(minutes > 0, ceil_blocks(seconds, tariff.block_seconds)).otherwise(F.lit(1)).cast("int")
    return minutes, blocks, blocks.cast("long") * F.lit(tariff.block_price)


def live_fees(sessions: DataFrame, as_of, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Reprice PARKED slots at ``as_of`` from their session start, one block minimum."""
    at = instant(as_of)
    minutes, blocks, cost = board_fee(F.col("parked_start_time"), at, tariff)
    parked = (F.col("status") == PARKED) & F.col("parked_start_time").isNotNull()
    return sessions.select(
        "location", "license_plate", "status", "parked_start_time",
        F.when(parked, minutes).otherwise(F.lit(0.0)).alias("parked_duration_minutes"),
        F.when(parked, blocks).otherwise(F.lit(0)).cast("int").alias("parked_blocks"),
        F.when(parked, cost).otherwise(F.lit(0).cast("long")).alias("total_cost"),
        "last_update")


def exit_receipts_rows(valid: DataFrame, as_of, tariff: Tariff = DEFAULT_TARIFF,
                       *, chunk_seconds: int = 86400) -> DataFrame:
    """Receipts with the exit row's own plate and cost kept for reconciliation."""
    return receipts_from_scan(location_scan(acting_rows(valid, as_of), chunk_seconds=chunk_seconds), tariff)


def receipts_from_scan(scanned: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Receipts for the exits of scanned rows that found their slot occupied."""
    pred = F.col("pred")
    exits = scanned.filter((F.col("action") == VEHICLE_EXITING) & pred.isNotNull()
                           & (pred.getField("action") != VEHICLE_EXITING))
    minutes, blocks, cost = board_fee(F.col("session_start"), F.col("result_time"), tariff)
    return exits.select(
        "partition", "offset", pred.getField("plate").alias("license_plate"), "location",
        F.col("result_time").alias("exit_time"), minutes.alias("final_duration_minutes"),
        blocks.alias("final_blocks"), cost.alias("final_cost"),
        F.col("license_plate").alias("exit_plate"), F.col("total_cost").alias("reported_cost"))


def exit_receipts(valid: DataFrame, as_of, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """Bill the slot's occupant when an exit arrives for an occupied slot."""
    return exit_receipts_rows(valid, as_of, tariff).select(
        "partition", "offset", "license_plate", "location", "exit_time", "final_duration_minutes",
        "final_blocks", "final_cost")


def bill_reconciliation(valid: DataFrame, as_of, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """The processor's exit charge against the board's receipt for every receipt."""
    r = exit_receipts_rows(valid, as_of, tariff)
    return r.select(
        "partition", "offset", "location", "exit_plate", F.col("license_plate").alias("occupant"),
        (F.col("exit_plate") == F.col("license_plate")).alias("same_vehicle"),
        "reported_cost", F.col("final_cost").alias("receipt_cost"),
        (F.col("final_cost") - F.col("reported_cost")).alias("difference"))


def messages_processed(valid: DataFrame, as_of) -> DataFrame:
    """Result messages with a plate and a location up to ``as_of``, whatever they say."""
    rows = valid.filter(F.col("result_time") <= instant(as_of))
    return rows.agg(F.count(F.lit(1)).alias("messages_processed"))


def activity_log(valid: DataFrame, as_of, *, chunk_seconds: int = 86400) -> DataFrame:
    """One text line per entry, parking update and exit from an occupied slot."""
    scanned = location_scan(acting_rows(valid, as_of), chunk_seconds=chunk_seconds)
    clock = F.concat(F.lit("["), local_clock(F.col("result_time")), F.lit("] "))
    act = F.col("action")
    pred = F.col("pred")
    occupied_exit = (act == VEHICLE_EXITING) & pred.isNotNull() & (pred.getField("action") != VEHICLE_EXITING)
    line = (F.when(act == VEHICLE_ENTERED,
                   F.concat(clock, F.lit("Xe "), F.col("license_plate"), F.lit(" vào tại "), F.col("location")))
            .when(act.isin(*PARKING_ACTIONS),
                  F.concat(clock, F.lit("Cập nhật: "), F.col("license_plate"), F.lit(" tại "), F.col("location"),
                           F.lit(" - "), one_decimal(F.col("parked_duration_minutes")), F.lit(" phút - "),
                           grouped_digits(F.col("total_cost"), ","), F.lit(" VNĐ")))
            .when(occupied_exit,
                  F.concat(clock, F.lit("Xe "), pred.getField("plate"), F.lit(" ra khỏi "), F.col("location"))))
    return (scanned.select("partition", "offset", "result_time", line.alias("line"))
            .filter(F.col("line").isNotNull()))


def slot_turnover(valid: DataFrame, as_of, tariff: Tariff = DEFAULT_TARIFF,
                  *, chunk_seconds: int = 86400) -> DataFrame:
    """Per slot: sessions hosted, entries, receipts issued and money billed, and whether occupied now."""
    scanned = location_scan(acting_rows(valid, as_of), chunk_seconds=chunk_seconds)
    pred = F.col("pred")
    found_empty = (F.col("action") != VEHICLE_EXITING) & (pred.isNull() | (pred.getField("action") == VEHICLE_EXITING))
    receipt = (F.col("action") == VEHICLE_EXITING) & pred.isNotNull() & (pred.getField("action") != VEHICLE_EXITING)
    _, blocks, cost = board_fee(F.col("session_start"), F.col("result_time"), tariff)
    return scanned.groupBy("location").agg(
        F.count_if(found_empty).alias("sessions"),
        F.count_if(F.col("action") == VEHICLE_ENTERED).alias("entries"),
        F.count_if(receipt).alias("receipts"),
        F.coalesce(F.sum(F.when(receipt, cost)), F.lit(0).cast("long")).alias("billed"),
        (F.max_by(F.col("action"), F.col("_v")) != VEHICLE_EXITING).alias("occupied_now"),
    )
