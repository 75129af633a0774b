"""Reports derived from the lifecycle: visits, vehicle state, ignored events and per-plate activity.

All of them are aggregations or filters over ``lifecycle_rows`` output, so
they inherit its partitioning; aggregations are partial before any shuffle
and a hot plate is no harder than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.columns import instant
from lotwise.config import (
    DEFAULT_TARIFF, ENTERING, KNOWN_STATUSES, PARKING_UPDATED, Tariff, VEHICLE_ENTERED, VEHICLE_EXITING,
    VEHICLE_PARKED,
)

STATE_COLUMNS = ["license_plate", "location", "status", "parked_start_time", "last_update_time", "parked_blocks",
                 "total_cost"]


def number_within(df: DataFrame, key: str, chunk: str, order: str, name: str) -> DataFrame:
    """Number rows 1, 2, ... per ``key`` in ``order``, where ``chunk`` is monotone in ``order``.

    Counts per (key, chunk) are summed over earlier chunks, then rows are
    numbered inside their chunk, so a key with many rows is numbered by many
    tasks.
    """
    counts = df.groupBy(key, chunk).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(key, chunk, F.coalesce(
        F.sum("_n").over(Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_before"))
    inner = F.row_number().over(Window.partitionBy(key, chunk).orderBy(order))
    return (df.join(offsets, [key, chunk], "left")
            .withColumn(name, (F.col("_before") + inner).cast("int")).drop("_before"))


def visit_summaries(lifecycle: DataFrame, *, tasks: int | None = None) -> DataFrame:
    """One row per visit: entry, first parking, exit, row count and final charge.

    A visit is identified by the latest EXITING event before it (``_visit``),
    which every row of the visit shares. ``tasks`` is that of ``lifecycle_rows``.
    """
    act = F.col("action")
    if tasks:
        lifecycle = lifecycle.repartition(tasks, "license_plate", "_visit")
    visits = lifecycle.groupBy("license_plate", "_visit").agg(
        F.min("_chunk").alias("_vchunk"),
        F.min("_o").alias("_first_o"),
        F.min(F.when(act == VEHICLE_ENTERED, F.col("timestamp"))).alias("entered_at"),
        F.min(F.when(act == VEHICLE_PARKED, F.col("timestamp"))).alias("first_parked_at"),
        F.max(F.when(act == VEHICLE_EXITING, F.struct(F.col("timestamp").alias("t"), F.col("location").alias("loc"),
                                                      F.col("parked_blocks").alias("b"),
                                                      F.col("total_cost").alias("c")))).alias("_exit"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(act == VEHICLE_PARKED).alias("parking_starts"),
    )
    if tasks:
        visits = visits.repartition(tasks, "license_plate", "_vchunk")
    numbered = number_within(visits, "license_plate", "_vchunk", "_first_o", "visit_no")
    return numbered.select(
        "license_plate", "visit_no", "entered_at", "first_parked_at",
        F.col("_exit.t").alias("exited_at"), F.col("_exit.loc").alias("exit_location"), "rows", "parking_starts",
        F.col("_exit.b").alias("blocks"), F.col("_exit.c").alias("cost"))


def vehicle_state(lifecycle: DataFrame, tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """The stored record of every vehicle whose state is not none after its last row.

    ``lifecycle`` should already be limited to events up to the wanted instant.
    """
    act = F.col("action")
    last = lifecycle.groupBy("license_plate").agg(
        F.max(F.struct(F.col("_o").alias("o"), act.alias("action"), F.col("status").alias("status"),
                       F.col("parked_start_time").alias("start"), F.col("timestamp").alias("t"),
                       F.col("parked_blocks").alias("blocks"))).alias("last"),
        F.max(F.when(act.isin(VEHICLE_ENTERED, VEHICLE_PARKED, PARKING_UPDATED),
                     F.struct(F.col("_o").alias("o"), F.col("location").alias("loc")))).alias("placed"),
    )
    return last.filter(F.col("last.action") != VEHICLE_EXITING).select(
        "license_plate", F.col("placed.loc").alias("location"), F.col("last.status").alias("status"),
        F.col("last.start").alias("parked_start_time"), F.col("last.t").alias("last_update_time"),
        F.col("last.blocks").alias("parked_blocks"),
        (F.col("last.blocks").cast("long") * F.lit(tariff.block_price)).alias("total_cost"))


def stale_vehicle_state(state: DataFrame, as_of, idle_hours: float = 24.0) -> DataFrame:
    """Vehicles whose state has not changed for ``idle_hours``: candidates for expiry."""
    at = F.unix_seconds(instant(as_of))
    idle = (at - F.unix_seconds(F.col("last_update_time"))) / F.lit(3600.0)
    return state.withColumn("idle_hours", idle).filter(F.col("idle_hours") >= F.lit(idle_hours))


def ignored_events(lifecycle_all: DataFrame) -> DataFrame:
    """Valid events that yield no lifecycle row, with the reason (``keep_ignored`` rows)."""
    st = F.col("status_code")
    reason = (F.when(~st.isin(*KNOWN_STATUSES), "unknown_status")
              .when(st == ENTERING, "repeated_entry")
              .otherwise("no_open_visit"))
    return lifecycle_all.filter(F.col("action").isNull()).select(
        "partition", "offset", "license_plate", "event_time", "status_code", reason.alias("reason"))


def slot_changes(lifecycle: DataFrame) -> DataFrame:
    """Parking updates at a different location than the plate's previous row."""
    prev = F.col("_last_parking").getField("location")
    return lifecycle.filter((F.col("action") == PARKING_UPDATED) & (prev != F.col("location"))).select(
        "partition", "offset", "license_plate", "timestamp", prev.alias("from_location"),
        F.col("location").alias("to_location"))


def plate_activity(lifecycle_all: DataFrame) -> DataFrame:
    """Per plate: valid events, acting events, visits, exits, charges, first and last sighting.

    Visits are exits plus one when the last acting row leaves a visit open.
    """
    act = F.col("action")
    exits = act == VEHICLE_EXITING
    per_plate = lifecycle_all.groupBy("license_plate").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(act).alias("acting"),
        F.count_if(exits).alias("exits"),
        F.coalesce(F.sum(F.when(exits, F.col("total_cost"))), F.lit(0).cast("long")).alias("charged"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.max(F.when(act.isNotNull(), F.struct(F.col("_o").alias("o"), act.alias("a")))).alias("_last"),
    )
    open_visit = (F.col("_last").isNotNull() & (F.col("_last.a") != VEHICLE_EXITING)).cast("long")
    return per_plate.select("license_plate", "events", "acting", (F.col("exits") + open_visit).alias("visits"),
                            "exits", "charged", "first_seen", "last_seen")
