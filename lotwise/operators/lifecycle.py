"""The per-vehicle parking state machine, as window scans.

Per plate the state is *none* or a status with an optional parking start:

========  ===========  =================  =========================================
Event     State        Action             Next state
========  ===========  =================  =========================================
ENTERING  none         vehicle_entered    ENTERING, no start
ENTERING  any          (ignored)          unchanged
PARKED    PARKED       parking_updated    PARKED, start kept
PARKED    other/none   vehicle_parked     PARKED, start = t
MOVING    any          vehicle_moving     MOVING, start kept
EXITING   any          vehicle_exiting    none
MOVING,   none         (ignored)          none
EXITING
other     either       (ignored)          unchanged
========  ===========  =================  =========================================

Minutes are ``(t - start) / 60`` (0 without a start); blocks are the started
ten-minute blocks, except 0 on entry, 1 on a parking start and, on a move,
the blocks of the visit's latest parking row.

No recursion is needed: every decision is a function of a few *prefix*
quantities over the plate's ordered events (the latest EXITING, the latest
ENTERING-or-PARKED, the status of the latest PARKED/MOVING/EXITING row, the
latest parking start, the latest parking row).  Each is a running maximum,
which is associative, so the scan splits in two levels:

1. rows are partitioned by ``(plate, chunk)`` and the prefixes are computed
   inside each chunk with ordinary window frames;
2. a small per-chunk summary is scanned per plate to give each chunk the
   prefixes carried in from the chunks before it (and the first acting row
   of the chunks after it), and joined back.

Chunks are time buckets, but only for *hot* plates (a bounded set found by
counting keys); every other plate is one chunk and needs no carry.  A hot
plate's history is therefore spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.config import (
    DEFAULT_TARIFF, ENTERING, EXITING, MOVING, PARKED, PARKING_UPDATED, Tariff, VEHICLE_ENTERED,
    VEHICLE_EVENT, VEHICLE_EXITING, VEHICLE_MOVING, VEHICLE_PARKED,
)
from lotwise.functions.columns import ceil_blocks

PLATE = "license_plate"
# The columns of valid events the scan reads.
SCAN_COLUMNS = [PLATE, "partition", "offset", "event_time", "location", "status_code"]

LIFECYCLE_COLUMNS = ["partition", "offset", "timestamp", "timestamp_unix", "license_plate", "location",
                     "status", "action", "parked_duration_minutes", "parked_blocks", "total_cost",
                     "event_type"]


def hot_plates(envelope: DataFrame, *, fraction: float = 1e-5, min_rows: int = 5000) -> DataFrame:
    """Plates holding at least ``fraction`` of all messages (and ``min_rows``).

    Counted on the message key (the plate as the producer sent it), which
    needs no JSON decoding.  At most ``1 / fraction`` plates can qualify, so
    the result is small enough to broadcast by construction.
    """
    counts = envelope.filter(F.col("key").isNotNull()).groupBy("key").count()
    total = counts.agg(F.sum("count")).scalar()
    threshold = F.greatest(F.lit(min_rows).cast("double"), total * F.lit(fraction))
    return counts.filter(F.col("count") >= threshold).select(F.col("key").cast("string").alias(PLATE))


def scan_tasks(messages: DataFrame, rows: int = 100_000) -> int:
    """Into how many tasks a scan of the events in ``messages`` is cut: each sorts about ``rows`` of them, however long the history is.

    The messages are only counted, which reads no column of a landed table.
    """
    return max(messages.sparkSession.sparkContext.defaultParallelism, -(-messages.count() // rows))


def with_chunks(events: DataFrame, hot: DataFrame | None, chunk_seconds: int) -> DataFrame:
    """Add ``_chunk``: an event-time bucket for hot plates, 0 for every other plate."""
    if hot is None:
        return events.withColumn("_chunk", F.lit(0).cast("long"))
    flagged = events.join(F.broadcast(hot.select(PLATE).withColumn("_hot", F.lit(True))), PLATE, "left")
    chunk = F.when(F.col("_hot"), F.floor(F.unix_seconds("event_time") / F.lit(chunk_seconds)))
    return flagged.withColumn("_chunk", F.coalesce(chunk, F.lit(0)).cast("long")).drop("_hot")


def _later(a: Column, b: Column) -> Column:
    """``a > b`` where a missing ``b`` counts as earlier than everything."""
    return a.isNotNull() & (b.isNull() | (a > b))


def lifecycle_rows(events: DataFrame, *, hot: DataFrame | None = None, chunk_seconds: int = 3600,
                   tariff: Tariff = DEFAULT_TARIFF, keep_ignored: bool = False, tasks: int | None = None) -> DataFrame:
    """Run valid events through the state machine.

    Returns one row per acting event (or every event with ``keep_ignored``,
    ``action`` null for ignored ones) with the result columns plus internal
    columns used by the derived operators:

    * ``_o``: the ordering key ``struct(event_time, offset, partition)``;
    * ``_chunk``: the scan chunk (0 for plates that are not hot);
    * ``_visit``: the latest EXITING before the row (any, acting or not),
      which identifies the visit;
    * ``parked_start_time``: the visit's current parking start;
    * ``_next_t``: for parking rows, the time of the plate's next acting row;
    * ``_last_parking``: for moves and parking rows, the visit's latest
      earlier parking row as ``struct(o, t, start, blocks, next_t, location)``.

    Copies of one message (equal partition and offset) are dropped here, after
    the plate shuffle, so callers need not deduplicate first.

    ``tasks`` (see :func:`scan_tasks`) bounds the memory of a task; without it, Spark merges small shuffle partitions.
    """
    bs = tariff.block_seconds
    st = F.col("status_code")
    is_e, is_p, is_m, is_x = (st == ENTERING), (st == PARKED), (st == MOVING), (st == EXITING)
    is_pmx = is_p | is_m | is_x
    t = F.col("event_time")

    # Exactly the columns both branches of the scan use, so the per-chunk
    # summary reuses the event shuffle instead of decoding the input again.
    events = events.select(*SCAN_COLUMNS)
    rows = with_chunks(events, hot, chunk_seconds)
    if tasks:
        rows = rows.repartition(tasks, PLATE, "_chunk")
    rows = rows.withColumn(
        "_o", F.struct(F.col("event_time").alias("t"), "offset", "partition"))
    w = Window.partitionBy(PLATE, "_chunk").orderBy("event_time", "offset", "partition")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(PLATE, "_chunk")

    # Copies of one message sort next to each other; keep the first.
    rows = rows.withColumn("_prev_id", F.lag(F.struct("partition", "offset")).over(w))
    rows = rows.filter(F.col("_prev_id").isNull() | (F.col("_prev_id") != F.struct("partition", "offset")))

    # Level 1: prefixes inside the chunk.
    rows = rows.select(
        "*",
        F.max(F.when(is_x, F.col("_o"))).over(before).alias("_a_last_x"),
        F.max(F.when(is_e | is_p, F.col("_o"))).over(before).alias("_a_last_ep"),
        F.max(F.when(is_pmx, F.struct(F.col("_o").alias("o"), st.alias("st")))).over(before)
        .getField("st").alias("_a_prev_pmx"),
        F.min(F.when(is_pmx, F.struct(F.col("_o").alias("o"), st.alias("st"), t.alias("t"))))
        .over(whole).alias("_first_pmx"),
        # The next PARKED/MOVING/EXITING row: a forward offset that skips other
        # rows, linear per partition (an unbounded-following frame is not).
        F.expr(f"lead(CASE WHEN status_code IN ('{PARKED}', '{MOVING}', '{EXITING}') "
               "THEN named_struct('o', _o, 't', event_time) END, 1) IGNORE NULLS "
               "OVER (PARTITION BY license_plate, _chunk ORDER BY event_time, `offset`, `partition`)")
        .alias("_a_next_pmx"),
    )
    det_rs = is_p & F.col("_a_prev_pmx").isNotNull() & (F.col("_a_prev_pmx") != PARKED)
    rows = rows.withColumn("_det_rs", det_rs).withColumn(
        "_a_rs", F.max(F.when(F.col("_det_rs"), F.struct(F.col("_o").alias("o"), t.alias("t")))).over(upto))

    # Level 2: per-chunk summary, scanned per plate.  A plate that is not hot
    # has one chunk and gets an empty carry.  The summary is built from the
    # same shuffled rows as the scan itself, so that shuffle is reused.
    summary = (rows.groupBy(PLATE, "_chunk").agg(
        F.max(F.when(is_x, F.col("_o"))).alias("c_last_x"),
        F.max(F.when(is_e | is_p, F.col("_o"))).alias("c_last_ep"),
        F.max(F.when(is_pmx, F.struct(F.col("_o").alias("o"), st.alias("st")))).alias("c_last_pmx"),
        F.min(F.when(is_pmx, F.struct(F.col("_o").alias("o"), st.alias("st"), t.alias("t")))).alias("c_first_pmx"),
        F.min(F.when(is_e | is_p, F.struct(F.col("_o").alias("o"), t.alias("t")))).alias("c_first_ep"),
        F.max(F.when(F.col("_det_rs"), F.struct(F.col("_o").alias("o"), t.alias("t")))).alias("c_rs_det"),
        F.max(F.when(is_p, F.struct(F.col("_o").alias("o"), t.alias("t"), F.col("_a_rs").alias("rs"),
                                    F.col("_det_rs").alias("det"), F.col("_a_next_pmx").alias("next"),
                                    F.col("location").alias("location"))))
        .alias("c_last_p"),
    ))
    wb = Window.partitionBy(PLATE).orderBy("_chunk")
    bb = wb.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        "*",
        F.max("c_last_x").over(bb).alias("k_last_x"),
        F.max("c_last_ep").over(bb).alias("k_last_ep"),
        F.max("c_last_pmx").over(bb).getField("st").alias("k_prev_pmx"),
    )
    first = F.col("c_first_pmx")
    first_rs = (first.getField("st") == PARKED) & (F.col("k_prev_pmx").isNull() | (F.col("k_prev_pmx") != PARKED))
    open_at_start = _later(F.col("k_last_ep"), F.col("k_last_x"))
    summary = summary.select(
        "*",
        first_rs.alias("c_first_rs"),
        F.greatest(F.col("c_rs_det"),
                   F.when(first_rs, F.struct(first.getField("o").alias("o"), first.getField("t").alias("t"))))
        .alias("c_rs"),
        F.when(open_at_start, first.getField("t")).otherwise(F.col("c_first_ep").getField("t"))
        .alias("c_first_acting_t"),
    )
    summary = summary.select(
        "*",
        F.max("c_rs").over(bb).alias("k_rs"),
        # Chunks are in order of time, so the next one that acts holds the earliest time.
        F.expr(f"lead(c_first_acting_t, 1) IGNORE NULLS OVER (PARTITION BY {PLATE} ORDER BY _chunk)")
        .alias("k_next_acting_t"),
    )
    lp = F.col("c_last_p")
    lp_rs = lp.getField("det") | ((lp.getField("o") == first.getField("o")) & F.col("c_first_rs"))
    lp_start = F.coalesce(
        lp.getField("rs").getField("t"),
        F.when(F.col("c_first_rs") & (first.getField("o") <= lp.getField("o")), first.getField("t")),
        F.col("k_rs").getField("t"))
    lp_blocks = F.when(lp_rs, F.lit(1)).otherwise(
        ceil_blocks(F.unix_seconds(lp.getField("t")) - F.unix_seconds(lp_start), bs))
    lp_next = F.coalesce(lp.getField("next").getField("t"), F.col("k_next_acting_t"))
    summary = summary.withColumn("c_last_p_full", F.when(lp.isNotNull(), F.struct(
        lp.getField("o").alias("o"), lp.getField("t").alias("t"), lp_start.alias("start"),
        lp_blocks.alias("blocks"), lp_next.alias("next_t"), lp.getField("location").alias("location"))))
    carry = summary.select(
        PLATE, "_chunk", "k_last_x", "k_last_ep", "k_prev_pmx", "k_rs", "k_next_acting_t",
        F.max("c_last_p_full").over(bb).alias("k_last_p"))

    rows = rows.join(carry, [PLATE, "_chunk"], "left")

    # Resolve each row from its in-chunk prefixes and the carried ones.
    last_x = F.coalesce(F.col("_a_last_x"), F.col("k_last_x"))
    last_ep = F.coalesce(F.col("_a_last_ep"), F.col("k_last_ep"))
    is_open = _later(last_ep, last_x)
    prev_pmx = F.coalesce(F.col("_a_prev_pmx"), F.col("k_prev_pmx"))
    row_first_rs = ((F.col("_first_pmx").getField("st") == PARKED)
                    & (F.col("k_prev_pmx").isNull() | (F.col("k_prev_pmx") != PARKED)))
    is_rs = is_p & (prev_pmx.isNull() | (prev_pmx != PARKED))
    rs = F.coalesce(
        F.col("_a_rs"),
        F.when(row_first_rs & (F.col("_first_pmx").getField("o") <= F.col("_o")),
               F.struct(F.col("_first_pmx").getField("o").alias("o"), F.col("_first_pmx").getField("t").alias("t"))),
        F.col("k_rs"))
    start = F.when(_later(rs.getField("o"), last_x), rs.getField("t"))
    action = (F.when(is_e & ~is_open, VEHICLE_ENTERED)
              .when(is_p & is_rs, VEHICLE_PARKED)
              .when(is_p, PARKING_UPDATED)
              .when(is_m & is_open, VEHICLE_MOVING)
              .when(is_x & is_open, VEHICLE_EXITING))
    rows = rows.select(
        "*",
        last_x.alias("_visit"),
        action.alias("action"),
        start.alias("parked_start_time"),
        F.when(is_p, F.coalesce(F.col("_a_next_pmx").getField("t"), F.col("k_next_acting_t"))).alias("_next_t"),
    )
    seconds = F.unix_seconds(t) - F.unix_seconds(F.col("parked_start_time"))
    act = F.col("action")
    p_blocks = F.when(act == VEHICLE_PARKED, F.lit(1)).otherwise(ceil_blocks(seconds, bs))
    rows = rows.withColumn("_p_blocks", F.when(is_p, p_blocks))

    # Moves report the visit's latest parking row, which may sit in an earlier chunk;
    # updates use it to see where the vehicle stood before.
    last_parking = F.coalesce(
        F.max(F.when(is_p, F.struct(F.col("_o").alias("o"), t.alias("t"),
                                    F.col("parked_start_time").alias("start"),
                                    F.col("_p_blocks").alias("blocks"), F.col("_next_t").alias("next_t"),
                                    F.col("location").alias("location"))))
        .over(before),
        F.col("k_last_p"))
    rows = rows.withColumn("_last_parking", F.when(
        (is_m | is_p) & _later(last_parking.getField("o"), F.col("_visit")), last_parking))

    minutes = F.coalesce(seconds / F.lit(60.0), F.lit(0.0))
    blocks = (F.when(act == VEHICLE_ENTERED, F.lit(0))
              .when(is_p, F.col("_p_blocks"))
              .when(act == VEHICLE_MOVING, F.coalesce(F.col("_last_parking").getField("blocks"), F.lit(0)))
              .when(act == VEHICLE_EXITING, F.coalesce(ceil_blocks(seconds, bs), F.lit(0))))
    rows = rows.select(
        "*",
        F.when(act.isin(VEHICLE_ENTERED, VEHICLE_PARKED), F.lit(0.0)).otherwise(minutes)
        .alias("parked_duration_minutes"),
        blocks.cast("int").alias("parked_blocks"),
    )
    rows = rows.select(
        "*",
        (F.col("parked_blocks").cast("long") * F.lit(tariff.block_price)).alias("total_cost"),
        F.col("event_time").alias("timestamp"),
        F.unix_seconds(F.col("event_time")).alias("timestamp_unix"),
        st.alias("status"),
        F.lit(VEHICLE_EVENT).alias("event_type"),
    )
    if not keep_ignored:
        rows = rows.filter(act.isNotNull())
    return rows


def vehicle_lifecycle(events: DataFrame, **kwargs) -> DataFrame:
    """One priced result row per event that acts, in the result message layout."""
    return lifecycle_rows(events, **kwargs).select(*LIFECYCLE_COLUMNS)


def rows_for_action(lifecycle: DataFrame, action: str) -> DataFrame:
    """The lifecycle rows of one action (entries, parking starts, updates, moves, exits)."""
    return lifecycle.filter(F.col("action") == action).select(
        "partition", "offset", "timestamp", "license_plate", "location", "status", "action",
        "parked_duration_minutes", "parked_blocks", "total_cost")
