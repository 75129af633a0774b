"""Audits: compare what was charged, billed or reported for the same vehicle, slot or exit.

Two sides are never joined row to row. They are brought into one table and aggregated or scanned
by key, so a row that only one side has counts as well, and repeated keys cannot multiply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.config import DEFAULT_TARIFF, PARKING_ACTIONS, PARKING_UPDATED, Tariff, VEHICLE_EXITING, VEHICLE_PARKED
from lotwise.functions.columns import instant, plate_form
from lotwise.operators.lifecycle import PLATE, with_chunks
from lotwise.plans.scan import running_max_before


def _sum(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast("long")


def board_drift(lifecycle: DataFrame, reports: DataFrame, *, hot: DataFrame | None = None, chunk_seconds: int = 3600,
                tariff: Tariff = DEFAULT_TARIFF, tasks: int | None = None) -> DataFrame:
    """Per location, the fees reported to the board against the lifecycle's own charge at that time.

    ``lifecycle`` holds rows of ``lifecycle_rows``, ``reports`` valid result rows. Each parking report is priced by its
    plate's latest lifecycle row up to then; without one, or after an exit, it is unmatched.
    Both feeds are merged by time, and the latest lifecycle row is carried forward as a running maximum. Reports of a hot
    plate are spread over many tasks. ``tasks`` is that of ``lifecycle_rows``.
    """
    charged = lifecycle.select(
        PLATE, "event_time", F.lit(0).alias("side"), F.struct(
            F.col("_o").alias("o"), "action", "total_cost", F.col("parked_start_time").alias("start")).alias("row"))
    reported = (reports.where(F.col("applies") & F.col("action").isin(*PARKING_ACTIONS))
                .select(PLATE, F.col("result_time").alias("event_time"), F.lit(1).alias("side"), "location",
                        F.col("total_cost").alias("reported")))
    rows = with_chunks(charged.unionByName(reported, allowMissingColumns=True), hot, chunk_seconds)
    if tasks:
        rows = rows.repartition(tasks, PLATE, "_chunk")
    # Lifecycle rows come before reports of the same instant.
    merged = running_max_before(rows, [PLATE], "_chunk", F.col("row"), "last", order=["event_time", "side"]).where("side = 1")
    seconds = (F.unix_micros("event_time") - F.unix_micros("last.start")) / F.lit(1e6)
    so_far = F.ceil(seconds / F.lit(float(tariff.block_seconds))) * F.lit(tariff.block_price)
    parked = F.col("last.action").isin(VEHICLE_PARKED, PARKING_UPDATED)
    cost = F.when(F.col("last.action") != VEHICLE_EXITING, F.greatest("last.total_cost", F.when(parked, so_far)))
    priced = merged.select("location", "reported", cost.alias("cost"))
    matched = F.col("cost").isNotNull()
    return priced.groupBy("location").agg(
        F.count("*").alias("reports"), F.count_if(~matched).alias("unmatched"),
        F.count_if(matched & (F.col("cost") != F.col("reported"))).alias("drifted"),
        _sum(F.when(matched, F.col("reported"))).alias("reported_cost"), _sum("cost").alias("lifecycle_cost"),
    ).withColumn("drift", F.col("reported_cost") - F.col("lifecycle_cost"))


def exit_billing_audit(exits: DataFrame, receipts: DataFrame, as_of) -> DataFrame:
    """Per plate and second, the lifecycle's exit charges against the board's receipts.

    ``exits`` holds exit rows of the lifecycle, ``receipts`` rows of ``exit_receipts_rows``. A receipt belongs to
    the plate of its exit message, which may not be the occupant it bills. Every charge and every receipt
    counts in one row.
    """
    charges = exits.where(F.col("timestamp") <= instant(as_of)).select(
        PLATE, F.col("timestamp").alias("exit_time"), F.lit(1).alias("exits"), F.col("total_cost").alias("charged"))
    bills = receipts.select(
        F.col("exit_plate").alias(PLATE), F.timestamp_seconds(F.unix_seconds("exit_time")).alias("exit_time"),
        F.lit(1).alias("receipts"), F.col("final_cost").alias("billed"),
        (F.col("exit_plate") != F.col(PLATE)).cast("int").alias("other_vehicle"))
    return charges.unionByName(bills, allowMissingColumns=True).groupBy(PLATE, "exit_time").agg(
        *[_sum(c).alias(c) for c in ("exits", "charged", "receipts", "billed", "other_vehicle")],
    ).withColumn("difference", F.col("billed") - F.col("charged"))


def merged_plate_bills(events: DataFrame, lifecycle: DataFrame, merged: DataFrame) -> DataFrame:
    """Per vehicle, the exit charges of each plate spelling on its own against those of all spellings as one.

    ``events`` are valid events, ``lifecycle`` is their lifecycle and ``merged`` that of the same events with
    ``plate_form`` as their plate.
    """
    cost = F.when(F.col("action") == VEHICLE_EXITING, F.col("total_cost"))
    spelled = events.groupBy(PLATE).agg(F.lit(1).alias("plates"))
    sides = [spelled.select(plate_form(F.col(PLATE)).alias("plate_form"), "plates"),
             lifecycle.select(plate_form(F.col(PLATE)).alias("plate_form"), cost.alias("charged")).where("charged IS NOT NULL"),
             merged.select(F.col(PLATE).alias("plate_form"), cost.alias("merged_charged")).where("merged_charged IS NOT NULL")]
    rows = sides[0].unionByName(sides[1], allowMissingColumns=True).unionByName(sides[2], allowMissingColumns=True)
    return rows.groupBy("plate_form").agg(
        _sum("plates").alias("plates"), F.count("charged").alias("exits"), _sum("charged").alias("charged"),
        F.count("merged_charged").alias("merged_exits"), _sum("merged_charged").alias("merged_charged"),
    ).withColumn("difference", F.col("merged_charged") - F.col("charged"))


def late_bill_corrections(live_exits: DataFrame, final_exits: DataFrame) -> DataFrame:
    """Exit messages whose charge differs between the running job, which skips late events, and all events.

    Both sides hold exit rows of the lifecycle; one row per exit message that was missed, changed or should be withdrawn.
    """
    live = live_exits.withColumn("live_cost", F.col("total_cost"))
    final = final_exits.withColumn("final_cost", F.col("total_cost"))
    keys = ["partition", "offset", PLATE, F.col("timestamp").alias("exit_time"), "location"]
    both = live.select(*keys, "live_cost").unionByName(final.select(*keys, "final_cost"), allowMissingColumns=True)
    # The exit event is the same on both sides.
    bills = both.groupBy("partition", "offset").agg(
        *[F.max(c).alias(c) for c in (PLATE, "exit_time", "location", "live_cost", "final_cost")])
    correction = (F.when(F.col("live_cost").isNull(), "missed").when(F.col("final_cost").isNull(), "withdrawn")
                  .when(F.col("live_cost") != F.col("final_cost"), "changed"))
    zero = F.lit(0)
    return bills.select(
        "partition", "offset", PLATE, "exit_time", "location", correction.alias("correction"), "live_cost", "final_cost",
        (F.coalesce("final_cost", zero) - F.coalesce("live_cost", zero)).alias("difference")).where("correction IS NOT NULL")
