"""Lot reports: grids, counts, revenue, labels, history and approximate statistics.

The layout is a fixed, small dimension (one row per slot), so it is
broadcast; everything else is an aggregation over boards or lifecycle rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.config import ENTERING, LOCAL_OFFSET_SECONDS, PARKED, PARKING_UPDATED, VEHICLE_EXITING, VEHICLE_PARKED
from lotwise.functions.columns import instant, local_date, plate_form
from lotwise.functions.labels import duration_label, grouped_digits, one_decimal

# Marker the grid shows on an empty slot ("empty" in Vietnamese).
EMPTY_MARKER = "TRỐNG"
COST_SUFFIX = " đ"


def lot_grid(layout: DataFrame, fees: DataFrame) -> DataFrame:
    """One row per layout slot in floor, then numeric slot order, with its priced occupant."""
    order = F.row_number().over(Window.orderBy("floor", "slot"))
    grid = layout.join(fees.select("location", "license_plate", "status", "parked_duration_minutes",
                                            "parked_blocks", "total_cost", F.lit(True).alias("_occ")),
                                "location", "left")
    return grid.select("location", "floor", "slot", order.cast("int").alias("grid_order"),
                       F.coalesce(F.col("_occ"), F.lit(False)).alias("occupied"), "license_plate", "status",
                       "parked_duration_minutes", "parked_blocks", "total_cost")


def free_slots(layout: DataFrame, sessions: DataFrame) -> DataFrame:
    """Layout slots with no occupant (an ENTERING vehicle holds its slot)."""
    return layout.join(sessions.select("location"), "location", "left_anti").select(
        "location", "floor", "slot", "zone")


def occupancy(layout: DataFrame, sessions: DataFrame) -> DataFrame:
    """Total, occupied and available counts; outside locations count as occupied."""
    total = layout.agg(F.count(F.lit(1)).alias("n")).scalar()
    occ = sessions.agg(F.count(F.lit(1)).alias("occupied_count"))
    return occ.select(total.alias("total_locations"), "occupied_count",
                      (total - F.col("occupied_count")).alias("available_count"))


def floor_occupancy(layout: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per floor: slots, occupied, entering, parked and free (layout locations only)."""
    joined = layout.join(sessions.select("location", "status"), "location", "left")
    return joined.groupBy("floor").agg(
        F.count(F.lit(1)).alias("slots"), F.count("status").alias("occupied"),
        F.count_if(F.col("status") == ENTERING).alias("entering"),
        F.count_if(F.col("status") == PARKED).alias("parked"),
    ).withColumn("free", F.col("slots") - F.col("occupied"))


def reported_revenue(slots: DataFrame) -> DataFrame:
    """Sum of the last reported cost of current occupants (money owed, not takings)."""
    return slots.agg(F.coalesce(F.sum("total_cost"), F.lit(0)).cast("long").alias("total_revenue"))


def live_revenue(fees: DataFrame) -> DataFrame:
    """Sum of live fees over PARKED slots."""
    return fees.agg(F.coalesce(F.sum(F.when(F.col("status") == PARKED, F.col("total_cost"))), F.lit(0))
                    .cast("long").alias("total_revenue"))


def lot_statistics(layout: DataFrame, sessions: DataFrame, fees: DataFrame, processed: DataFrame) -> DataFrame:
    """The live board's statistics record as one row."""
    occ = occupancy(layout, sessions)
    return occ.select(
        "total_locations", "occupied_count", "available_count",
        live_revenue(fees).scalar().alias("total_revenue"),
        processed.scalar().alias("messages_processed"))


def _ranked(df: DataFrame) -> DataFrame:
    # Plain code-point order of the location text: A1, A10, A2.
    return df.withColumn("rank", F.row_number().over(Window.orderBy(F.col("location").cast("binary"))).cast("int"))


def occupied_table(slots: DataFrame) -> DataFrame:
    """All occupants of the slot map with reported fees, ranked by location text."""
    return _ranked(slots).select("rank", "location", "license_plate", "parked_duration_minutes", "parked_blocks",
                                 "total_cost")


def parked_table(fees: DataFrame) -> DataFrame:
    """PARKED occupants with live fees, ranked by location text."""
    return _ranked(fees.filter(F.col("status") == PARKED)).select(
        "rank", "location", "license_plate", "parked_start_time", "parked_duration_minutes", "parked_blocks",
        "total_cost")


def duration_labels(fees: DataFrame) -> DataFrame:
    """Board duration labels for each slot."""
    return fees.select("location", "parked_duration_minutes",
                       duration_label(F.col("parked_duration_minutes")).alias("duration_label"))


def money_labels(fees: DataFrame) -> DataFrame:
    """Board money labels for each slot, with dots and with commas."""
    return fees.select("location", "total_cost", grouped_digits(F.col("total_cost"), ".").alias("dots_label"),
                       grouped_digits(F.col("total_cost"), ",").alias("commas_label"))


def slot_labels(layout: DataFrame, slots: DataFrame) -> DataFrame:
    """Per layout slot: short plate, minutes and cost labels, or the empty marker."""
    joined = layout.select("location").join(
        slots.select("location", "license_plate", "parked_duration_minutes", "total_cost",
                     F.lit(True).alias("_occ")), "location", "left")
    occ = F.col("_occ").isNotNull()
    return joined.select(
        "location",
        F.when(occ, F.coalesce(F.substring("license_plate", 1, 10), F.lit("N/A"))).alias("plate_label"),
        F.when(occ, F.concat(one_decimal(F.col("parked_duration_minutes")), F.lit(" phút"))).alias("minutes_label"),
        F.when(occ, F.concat(grouped_digits(F.col("total_cost"), ","), F.lit(COST_SUFFIX))).alias("cost_label"),
        F.when(~occ, F.lit(EMPTY_MARKER)).alias("marker"))


def completed_visit_costs(exits: DataFrame) -> DataFrame:
    """What each completed visit cost, keyed by the exit message."""
    return exits.select("partition", "offset", "license_plate", F.col("timestamp").alias("exit_time"), "location",
                        F.col("parked_duration_minutes").alias("parked_minutes"),
                        F.col("parked_blocks").alias("blocks"), F.col("total_cost").alias("cost"))


def daily_revenue(exits: DataFrame) -> DataFrame:
    """Exit charges per local day."""
    return exits.groupBy(local_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("exits"), F.count_if(F.col("total_cost") > 0).alias("paid_exits"),
        F.sum("total_cost").alias("revenue"), F.count_distinct("license_plate").alias("plates"))


def revenue_by_zone(exits: DataFrame, layout: DataFrame) -> DataFrame:
    """Exit charges by the zone of the exit slot; unknown locations form their own zone."""
    joined = exits.join(layout.select("location", "zone"), "location", "left")
    return joined.groupBy(F.coalesce(F.col("zone"), F.lit("unknown")).alias("zone")).agg(
        F.count(F.lit(1)).alias("exits"), F.sum("total_cost").alias("revenue"),
        F.avg("parked_duration_minutes").alias("avg_minutes"))


def top_plates_by_charges(exits: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` plates with the largest total exit charges (ties: more exits, then plate)."""
    per_plate = exits.groupBy("license_plate").agg(F.count(F.lit(1)).alias("exits"),
                                                   F.sum("total_cost").alias("total_cost"))
    order = [F.col("total_cost").desc(), F.col("exits").desc(), F.col("license_plate").cast("binary").asc()]
    top = per_plate.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "license_plate", "exits", "total_cost")


def daily_distinct_plates_approx(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct plates per local day (HyperLogLog++, ``rsd`` relative error)."""
    return valid.groupBy(local_date(F.col("event_time")).alias("day")).agg(
        F.approx_count_distinct("license_plate", rsd).cast("double").alias("plates_estimate"))


def quantiles_approx(values: DataFrame, column: str, qs: list[float], out: str,
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna) as one row per q; values come from the input."""
    agg = values.agg(F.count(F.col(column)).alias("n"),
                     F.percentile_approx(column, qs, accuracy).alias("_q"), F.max(column).alias("_max"))
    return (agg.filter(F.col("n") > 0)
            .select("n", "_max", F.posexplode("_q").alias("_i", out))
            .select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
                    "n", out, "_max"))


def visit_duration_quantiles_approx(exits: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of billed minutes at exit."""
    return quantiles_approx(exits, "parked_duration_minutes", [0.5, 0.9, 0.99], "minutes_estimate").drop("_max")


def arrival_lag_quantiles_approx(valid_with_arrival: DataFrame) -> DataFrame:
    """Approximate percentiles of send time minus event time, with the exact largest lag."""
    lag = (F.unix_micros("arrival_time") - F.unix_micros("event_time")) / F.lit(1e6)
    q = quantiles_approx(valid_with_arrival.select(lag.alias("lag")), "lag", [0.5, 0.95, 0.99], "lag_estimate")
    return q.withColumnRenamed("_max", "max_lag")


def hour_grid(spark: SparkSession, since, until) -> DataFrame:
    """Every whole hour in ``[since, until)``."""
    return spark.range(1).select(F.explode(F.sequence(
        instant(since), instant(until) - F.expr("INTERVAL 1 SECOND"),
        F.expr("INTERVAL 1 HOUR"))).alias("hour")).filter(F.col("hour") < instant(until))


def hourly_occupancy(scanned: DataFrame, layout: DataFrame, hours: DataFrame, since, until) -> DataFrame:
    """Board occupancy at every whole hour, from scanned acting rows (``location_scan``).

    Each row's slot state holds from its time until the slot's next row; the
    hours inside that interval are enumerated with ``sequence`` (a slot's
    intervals are disjoint, so this stays at most one row per slot-hour).
    """
    hour_us = 3_600_000_000.0
    lo = F.greatest(F.unix_micros("result_time"), F.unix_micros(instant(since)))
    hi = F.least(F.coalesce(F.unix_micros("next_t"), F.unix_micros(instant(until))),
                 F.unix_micros(instant(until)))
    first_h = F.ceil(lo / F.lit(hour_us)).cast("long")
    last_h = (F.ceil(hi / F.lit(hour_us)) - 1).cast("long")
    held = (scanned.filter(F.col("action") != VEHICLE_EXITING)
            .select("location", F.when(F.col("action") == "vehicle_entered", F.lit(ENTERING))
                    .otherwise(F.lit(PARKED)).alias("status"), first_h.alias("h0"), last_h.alias("h1"))
            .filter(F.col("h0") <= F.col("h1"))
            .select("location", "status", F.explode(F.sequence("h0", "h1")).alias("h")))
    known = layout.select("location", F.lit(True).alias("_in"))
    counts = held.join(known, "location", "left").groupBy("h").agg(
        F.count(F.lit(1)).alias("occupied"), F.count_if(F.col("status") == ENTERING).alias("entering"),
        F.count_if(F.col("status") == PARKED).alias("parked"), F.count_if(F.col("_in").isNull()).alias("outside"))
    counts = counts.withColumn("hour", F.timestamp_seconds(F.col("h") * 3600)).drop("h")
    return hours.join(counts, "hour", "left").select(
        "hour", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                  for c in ("occupied", "entering", "parked", "outside")])


def full_lot_alerts(scanned: DataFrame, layout: DataFrame) -> DataFrame:
    """Periods when every layout slot was occupied, from scanned acting rows.

    The occupied count after each distinct result time is a running sum of
    per-row changes; it is computed per day with the earlier days' total
    carried in, so no single task sees the whole history.  Only the flips
    between full and not full reach the final (small) pairing step.
    """
    slots = layout.agg(F.count(F.lit(1))).scalar()
    pred = F.col("pred")
    before = (pred.isNotNull() & (pred.getField("action") != VEHICLE_EXITING)).cast("long")
    after = (F.col("action") != VEHICLE_EXITING).cast("long")
    changes = (scanned.join(layout.select("location"), "location", "left_semi")
               .groupBy("result_time").agg(F.sum(after - before).alias("d"))
               .withColumn("_day", F.floor(F.unix_seconds("result_time") / 86400).cast("long")))
    day_tot = changes.groupBy("_day").agg(F.sum("d").alias("_dt"))
    carry = day_tot.select("_day", F.coalesce(F.sum("_dt").over(
        Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_carry"))
    w = Window.partitionBy("_day").orderBy("result_time")
    counted = (changes.join(carry, "_day")
               .withColumn("count", F.col("_carry") + F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("prev", F.coalesce(F.lag("count").over(w), F.col("_carry"))))
    full, was_full = F.col("count") == slots, F.col("prev") == slots
    flips = counted.filter(full != was_full).select("result_time", full.alias("full"))
    paired = flips.withColumn("end_time", F.lead("result_time").over(Window.orderBy("result_time")))
    return paired.filter("full").select(F.col("result_time").alias("start_time"), "end_time",
                                        slots.cast("long").alias("slots"))


def hourly_revenue_profile(exits: DataFrame) -> DataFrame:
    """Exit charges by local hour of day (0-23): exits, revenue and mean billed minutes."""
    hour = (F.pmod(F.unix_seconds("timestamp") + F.lit(LOCAL_OFFSET_SECONDS), F.lit(86400)) / 3600).cast("int")
    return exits.groupBy(hour.alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("exits"), F.sum("total_cost").alias("revenue"),
        F.avg("parked_duration_minutes").alias("avg_minutes"))


def billed_blocks_histogram(exits: DataFrame) -> DataFrame:
    """Completed visits per billed block count, with the revenue of each count."""
    return exits.groupBy(F.col("parked_blocks").alias("blocks")).agg(
        F.count(F.lit(1)).alias("exits"), F.sum("total_cost").alias("revenue"))


# Printed plates: two digits, one or two series letters, a dash and five digits (43K-01234).
CANONICAL_PLATE = r"^[0-9]{2}[A-Z]{1,2}-[0-9]{5}$"


def plate_format_issues(valid: DataFrame) -> DataFrame:
    """Valid events whose plate is not in printed form, by the first issue that applies.

    Issues: ``empty``, ``trailing_space``, ``en_dash``, ``lower_case``,
    ``no_dash``, ``other``.  Such plates are kept apart by the state machine,
    so one vehicle can appear as several.
    """
    p = F.col("license_plate")
    issue = (F.when(p == "", "empty")
             .when(p.rlike(r"\s$"), "trailing_space")
             .when(p.contains("–"), "en_dash")
             .when(p.rlike("[a-z]"), "lower_case")
             .when(p.rlike(r"^[0-9]{2}[A-Z]{1,2}[0-9]{5}$"), "no_dash")
             .otherwise("other"))
    return (valid.filter(~p.rlike(CANONICAL_PLATE)).groupBy(issue.alias("issue"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct(p).alias("plates"),
                 F.min(p).alias("example")))


def plate_aliases(valid: DataFrame) -> DataFrame:
    """Plates that differ only by case, dash or trailing space, to decide which of them to merge.

    One row per plate text of each group of two or more, with its own and its group's valid events.
    Events are counted per plate text first, so a busy plate never travels as rows.
    """
    plates = valid.groupBy("license_plate").agg(F.count(F.lit(1)).alias("events")).withColumn("plate_form", plate_form(F.col("license_plate")))
    group = Window.partitionBy("plate_form")
    return (plates.select("plate_form", "license_plate", "events", F.count(F.lit(1)).over(group).alias("group_plates"),
                          F.sum("events").over(group).alias("group_events"))
            .where("group_plates > 1"))


def slot_utilisation(lifecycle: DataFrame, layout: DataFrame, since, until, *, chunk_seconds: int = 86400) -> DataFrame:
    """Per layout slot, how long it was held, how long by several vehicles at once, and by how many at most.

    ``lifecycle`` holds rows of ``lifecycle_rows``. A parking row holds its slot until the plate's next row. Arrivals
    and departures are summed per slot and second before anything is ordered, so a busy slot is no longer than its time.
    The number of vehicles is a running sum inside each slot and day, plus what the days before leave behind.
    """
    first, last = F.unix_seconds(instant(since)), F.unix_seconds(instant(until))
    holds = lifecycle.where(F.col("action").isin(VEHICLE_PARKED, PARKING_UPDATED)).select(
        "location", F.greatest(F.unix_seconds("event_time"), first).alias("begin"),
        F.least(F.coalesce(F.unix_seconds("_next_t"), last), last).alias("end")).where("begin < end")
    turn = F.explode(F.array(F.struct(F.col("begin").alias("at"), F.lit(1).alias("change")),
                             F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))).alias("turn")
    turns = (holds.join(layout.select("location"), "location", "left_semi").select("location", turn)
             .groupBy("location", "turn.at").agg(F.sum("turn.change").alias("change"))
             .withColumn("chunk", F.floor(F.col("at") / chunk_seconds)))
    inside, over_days = Window.partitionBy("location", "chunk").orderBy("at"), Window.partitionBy("location").orderBy("chunk")
    days = turns.groupBy("location", "chunk").agg(F.sum("change").alias("net"), F.min("at").alias("from")).select(
        "location", "chunk", (F.sum("net").over(over_days) - F.col("net")).alias("before"), F.lead("from").over(over_days).alias("then"))
    spans = turns.select("*", F.sum("change").over(inside).alias("here"), F.lead("at").over(inside).alias("next")).join(
        days, ["location", "chunk"]).select(
        "location", (F.col("here") + F.col("before")).alias("vehicles"),
        (F.coalesce("next", "then", "at") - F.col("at")).alias("seconds"))
    used = spans.groupBy("location").agg(
        F.sum(F.when(F.col("vehicles") > 0, F.col("seconds"))).alias("used_seconds"),
        F.sum(F.when(F.col("vehicles") > 1, F.col("seconds"))).alias("shared_seconds"),
        F.sum(F.col("vehicles") * F.col("seconds")).alias("vehicle_seconds"), F.max("vehicles").alias("peak_vehicles"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c)
              for c in ("used_seconds", "shared_seconds", "vehicle_seconds", "peak_vehicles")]
    return (layout.select("location").join(used, "location", "left").select("location", *counts)
            .withColumn("used_share", F.col("used_seconds") / (last - first)))
