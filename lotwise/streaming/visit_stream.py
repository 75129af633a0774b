"""Ended visits as a running query, with visits closed whose exit no camera saw.

A vehicle without news for a day has left: its visit ends then, and its next entry opens a new one. To give the same
visits however the feed is cut into batches, an event waits until the watermark shows that no countable event of its
second can still arrive. Messages count when they are sent at most ``lag`` after the event. The timer that settles
waiting events also ends idle visits, with no new event of the plate, and a plate without either keeps no state.
Plates share stored values and timers by groups, as in :mod:`lotwise.streaming.lifecycle_stream`.
"""

from __future__ import annotations

import json
from collections import namedtuple
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessorHandle
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from lotwise.config import DEFAULT_TARIFF, Tariff
from lotwise.operators.events import valid_events
from lotwise.session import ship_package, use_rocksdb_state
from lotwise.streaming.lifecycle_stream import GROUP_SCHEMA, NO_STATE, WAITING_SCHEMA, STEP_SCHEMA, Event, PlateLifecycle, by_plate, plate_group

VISIT_SCHEMA = StructType([
    StructField("partition", IntegerType()), StructField("offset", LongType()), StructField("license_plate", StringType()),
    StructField("opened_at", TimestampType()), StructField("last_seen_at", TimestampType()),
    StructField("ended_at", TimestampType()), StructField("ended", StringType()), StructField("location", StringType()),
    StructField("blocks", IntegerType()), StructField("cost", LongType()),
])

# The open visit: its first lifecycle row, and place and charge of its latest.
Open = namedtuple("Open", ["partition", "offset", "opened", "seen", "location", "blocks", "cost"])


class VisitLifecycle(PlateLifecycle):
    """The lifecycle's state machine over settled events, reporting each visit when it ends."""

    def __init__(self, idle_s: int, lag_s: int, tariff: Tariff = DEFAULT_TARIFF):
        super().__init__(None, None, tariff=tariff)
        self.idle_s, self.lag_s = idle_s, lag_s

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.group = handle.getValueState("group", GROUP_SCHEMA)
        self.waiting = handle.getListState("waiting", StructType([StructField("license_plate", StringType()), *WAITING_SCHEMA]))

    def _settled_ms(self, t: int) -> int:
        """The watermark from which on no countable event of second ``t`` can arrive."""
        return (t + self.lag_s) * 1000 + 1

    def _wake(self, t: int) -> None:
        """Have the timer fire once second ``t`` is settled, or sooner if it is set to."""
        at, timers = self._settled_ms(t), list(self.handle.listTimers())
        if not timers or at < min(timers):
            for timer in timers:
                self.handle.deleteTimer(timer)
            self.handle.registerTimer(at)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs()
        # What is settled is final: copies of its messages must not count again.
        events = [(plate, *e) for plate, batch in by_plate(rows).items() for e in batch if self._settled_ms(e.t) > watermark]
        if events:
            self.waiting.appendList(events)
            self._wake(min(Event(*e).t for _, *e in events))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        watermark = timerValues.getCurrentWatermarkInMs()
        open_visits, _ = self._load_group()
        waiting: dict[str, set[Event]] = {plate: set() for plate in open_visits}
        for plate, *event in self.waiting.get():
            waiting.setdefault(plate, set()).add(Event(*event))
        ended: list = []
        later: list = []
        for plate, events in waiting.items():
            s, visit = open_visits.pop(plate, ({}, None))
            s, visit, rest = self._settle(plate, NO_STATE | s, visit and Open(*visit), events, watermark, ended)
            later += [(plate, *e) for e in rest]
            if visit:
                open_visits[plate] = ({k: v for k, v in s.items() if v is not None}, visit)
        self._keep(open_visits, later)
        yield pd.DataFrame(ended, columns=VISIT_SCHEMA.fieldNames())

    def _settle(self, plate: str, s: dict, visit: Open | None, events: set[Event], watermark: int,
                ended: list) -> tuple[dict, Open | None, list[Event]]:
        """Apply a plate's settled events and end its visits; returns its state, open visit and events that still wait."""
        due, later, newest = [], [], None
        for e in sorted(events):  # by arrival: an event older than one before it is stale
            if newest is None or e.t >= newest:
                newest = e.t
                (due if self._settled_ms(e.t) <= watermark else later).append(e)
        for e in sorted(due, key=lambda e: (e.t, e.offset, e.partition)):
            if visit and e.t >= visit.seen + self.idle_s:
                ended.append(self._ended(plate, visit, visit.seen + self.idle_s, "expired"))
                visit, s = None, dict(NO_STATE)
            rows: list = []
            if self._apply(plate, s, e, rows):
                blocks = rows[0][STEP_SCHEMA.fieldNames().index("blocks")]
                first = visit or Open(e.partition, e.offset, e.t, *[None] * 4)
                visit = first._replace(seen=e.t, location=e.location, blocks=blocks, cost=blocks * self.tariff.block_price)
                if s["status"] is None:
                    ended.append(self._ended(plate, visit, e.t, "exited"))
                    visit = None
        if visit and self._settled_ms(visit.seen + self.idle_s) <= watermark:
            ended.append(self._ended(plate, visit, visit.seen + self.idle_s, "expired"))
            visit = None
        return s, visit, later

    def _keep(self, open_visits: dict, later: list[tuple]) -> None:
        if open_visits:
            self.group.update((json.dumps(open_visits), False))
        else:
            self.group.clear()
        if later:
            self.waiting.put(later)
        else:
            self.waiting.clear()
        if open_visits or later:
            self.handle.registerTimer(self._settled_ms(min(
                [Event(*e).t for _, *e in later] + [Open(*visit).seen + self.idle_s for _, visit in open_visits.values()])))

    def _ended(self, plate: str, v: Open, at: int, how: str) -> tuple:
        opened, seen, end = (pd.Timestamp(x, unit="s") for x in (v.opened, v.seen, at))
        return v.partition, v.offset, plate, opened, seen, end, how, v.location, v.blocks, v.cost


def ended_visits_stream(envelope_stream: DataFrame, *, idle: str = "24 hours", lag: str = "12 hours",
                        delay: str = "10 minutes", tariff: Tariff = DEFAULT_TARIFF) -> DataFrame:
    """One row per visit that ended, by its exit (``exited``) or after ``idle`` without a lifecycle row (``expired``).

    Events sent more than ``lag`` after they happened do not count, nor do stale ones. ``delay`` is how far messages
    may arrive out of sending order. A visit is reported ``lag`` and ``delay`` after its end at the latest,
    as long as messages keep coming.
    """
    idle_s, lag_s = (int(pd.Timedelta(x).total_seconds()) for x in (idle, lag))
    events = valid_events(envelope_stream.withWatermark("timestamp", delay), dedupe=False, with_arrival=True, streaming=True)
    # One expression over the watermark's column keeps the test above it: late messages still move the watermark.
    in_time = F.unix_micros("arrival_time") <= F.unix_micros("event_time") + F.lit(lag_s * 1_000_000)
    events = events.filter(F.when(F.col("arrival_time").isNotNull(), in_time).otherwise(F.lit(False))).select(
        plate_group(), "license_plate", "partition", "offset", "location", "status_code", F.unix_seconds("event_time").alias("t"),
        F.unix_micros("arrival_time").alias("arrival_us"))
    return events.groupBy("plates").transformWithStateInPandas(
        statefulProcessor=VisitLifecycle(idle_s, lag_s, tariff), outputStructType=VISIT_SCHEMA, outputMode="Append",
        timeMode="EventTime")


def start_visit_job(envelope_stream: DataFrame, *, checkpoint: str, table_path: str, available_now: bool = False, **options):
    """Append each ended visit once to a Parquet table; ``options`` are those of :func:`ended_visits_stream`."""
    ship_package(envelope_stream.sparkSession)
    use_rocksdb_state(envelope_stream.sparkSession)
    writer = (ended_visits_stream(envelope_stream, **options).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).format("parquet").option("path", table_path))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
