"""Remove word sequences that an earlier document already holds, found by recompression.

Every text is compressed in rounds: runs of equal symbols and pairs chosen by their names are joined
into named symbols. Names are hashes of content, so all tasks name alike without a shuffle. Apart from its
edges, a passage is cut into the same symbols wherever it occurs; the symbols' known surroundings
tell which ones are safe. Each window of words picks one safe symbol inside it as its anchor. Anchors in one
document only prove all their windows unique, so only windows of shared anchors are compared. Texts that
equal an earlier one as a whole are found by one name for all their words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from lotwise.llm.tables import saved
from lotwise.llm.words import SLICE, STEP, Words, mix, powers, text_slices
from lotwise.session import ship_package

WINDOW = 13
ROUNDS = 2
_BASE = 0xD1342543DE82EF95


class _Ranges:
    """Hashes of any ranges of a word sequence, from running sums."""

    def __init__(self, hashes: np.ndarray):
        self.back = powers(len(hashes) + 1, np.uint64(pow(_BASE, -1, 1 << 64)))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(len(hashes), np.uint64(_BASE)))])

    def __call__(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The hash of words ``low`` to ``high``, the last included."""
        return mix((self.sums[high + 1] - self.sums[low]) * self.back[low] + (high - low).astype(np.uint64) * STEP)


def _compress(name: np.ndarray, doc: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """One round: join runs and pairs. ``low`` and ``high`` bound the words that decide a symbol."""
    if not len(name):
        return name, doc, low, high
    left = (name & np.uint64(1)).astype(bool)
    joined = (doc[1:] == doc[:-1]) & ((name[1:] == name[:-1]) | (left[:-1] & ~left[1:]))
    first = np.flatnonzero(np.concatenate([[True], ~joined]))
    last = np.append(first[1:], len(name)) - 1
    place = np.arange(len(name)) - np.repeat(first, last - first + 1)
    total = np.add.reduceat(mix(name + (place + 1).astype(np.uint64) * STEP), first)
    # A symbol ends where its neighbour does not join, so the neighbours decide it too.
    before, after = np.maximum(first - 1, 0), np.minimum(last + 1, len(name) - 1)
    inner_low, inner_high = doc[before] == doc[first], doc[after] == doc[last]
    new_low = np.where(inner_low & (first > 0), low[before], low[first] - 1)
    new_high = np.where(inner_high & (last < len(name) - 1), high[after], high[last] + 1)
    return mix(total), doc[first], new_low, new_high


def _windows(words: Words, hashes: np.ndarray, ranges: _Ranges, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and anchor of every window of ``width`` words."""
    doc = words.documents()
    at = np.arange(max(len(hashes) - width + 1, 0))
    at = at[doc[at] == doc[at + width - 1]]
    anchor = ranges(at, at + width - 1)  # a window without a safe symbol is its own anchor
    open_ = np.ones(len(at), bool)
    levels = [(hashes, doc, np.arange(len(hashes)), np.arange(len(hashes)))]
    for _ in range(ROUNDS):
        levels.append(_compress(*levels[-1]))
    for name, _, low, high in reversed(levels[1:]):
        which = np.flatnonzero(open_)
        begin = np.searchsorted(low, at[which])
        end = np.searchsorted(high, at[which] + width - 1, "right") - 1
        inside = end >= begin
        which, begin, end = which[inside], begin[inside], end[inside]
        best = begin.copy()
        for step in range(1, int((end - begin).max(initial=0)) + 1):
            rival = np.minimum(begin + step, end)
            best = np.where(name[rival] < name[best], rival, best)
        anchor[which] = ranges(low[best], high[best])
        open_[which] = False
    return at, anchor


def _whole(batches):
    for ids, data, offsets in text_slices(batches, SLICE):
        words = Words(data, offsets)
        h = words.hashes()
        some = np.flatnonzero(words.counts)
        low = words.first[:-1][some]
        place = (np.arange(len(h)) - words.first[words.documents()] + 1).astype(np.uint64) * STEP
        names = [pa.array((np.add.reduceat(mix(x + place), low) if len(low) else h).view(np.int64)) for x in (h, mix(h + STEP))]
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(some)), *names, pa.array(words.counts[some])],
                                         ["doc", "name", "check", "n"])


def _anchors(width: int):
    def emit(batches):
        for ids, data, offsets in text_slices(batches, SLICE):
            words = Words(data, offsets)
            h = words.hashes()
            at, anchor = _windows(words, h, _Ranges(h), width)
            doc = words.documents()[at]
            fresh = np.ones(len(at), bool)
            fresh[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(anchor[fresh].view(np.int64)), ids.take(pa.array(doc[fresh]))],
                                             ["anchor", "doc_id"])

    return emit


def _candidates(width: int):
    def emit(batches):
        for batch in batches:
            at_row = 0
            for ids, data, offsets in text_slices([batch], SLICE):
                shared = batch.column(2).slice(at_row, len(ids))
                at_row += len(ids)
                words = Words(data, offsets)
                h = words.hashes()
                ranges = _Ranges(h)
                at, anchor = _windows(words, h, ranges, width)
                doc = words.documents()[at]
                owner = np.repeat(np.arange(len(ids)), shared.value_lengths().to_numpy())
                wanted = mix(shared.flatten().to_numpy().view(np.uint64) + owner.astype(np.uint64) * STEP)
                hit = np.isin(mix(anchor + doc.astype(np.uint64) * STEP), wanted)
                at, doc = at[hit], doc[hit]
                check = _Ranges(mix(h + STEP))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ranges(at, at + width - 1).view(np.int64)), pa.array(check(at, at + width - 1).view(np.int64)),
                     ids.take(pa.array(doc)), pa.array((at - words.first[doc]).astype(np.int32))],
                    ["window", "check", "doc", "at"])

    return emit


def _cut(width: int):
    def emit(batches):
        for batch in batches:
            text, counts, removed = [], [], []
            for value, starts, copy in zip(*batch.columns[1:], strict=True):
                data = (value.as_py() or "").encode()
                words = Words(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
                n = len(words.starts)
                counts.append(n)
                if copy.is_valid and n >= width:
                    removed.append(n)
                    text.append("")
                    continue
                if not starts.is_valid:
                    removed.append(0)
                    text.append(value.as_py())
                    continue
                edge = np.zeros(n + 1, int)
                at = starts.values.to_numpy()
                np.add.at(edge, at, 1)
                np.add.at(edge, at + width, -1)
                gone = np.cumsum(edge[:-1]) > 0
                removed.append(int(gone.sum()))
                # A removed word takes the white space before it along.
                begin = np.concatenate([[0], words.ends[:-1]])
                keep = np.concatenate([~gone, [True]])
                bounds = zip(np.append(begin, words.ends[-1])[keep], np.append(words.ends, len(data))[keep], strict=True)
                text.append(b"".join(data[a:b] for a, b in bounds).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(text, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                ["row", "text", "n_words", "n_removed"])

    return emit


def _without_repeats(docs: DataFrame, width: int) -> DataFrame:
    """``row, text, n_words, n_removed`` per input row; ``row`` holds the columns of ``docs`` other than ``text``.

    Rows may repeat an id with another text, so what to cut is kept by id and a hash of the text.
    """
    ship_package(docs.sparkSession)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    docs = docs.select(row, "text", F.struct("doc_id", F.xxhash64("text").alias("version")).alias("doc"))
    types = dict(docs.select("doc", "doc.doc_id").dtypes)
    whole = saved(docs.select("doc", "text").mapInArrow(_whole, f"doc {types['doc']}, name long, check long, n long"))
    first = saved(whole.groupBy("name", "check", "n").agg(F.min("doc.doc_id").alias("first"), F.max("doc.doc_id").alias("last"))
                  .where("first < last").drop("last"))
    copies = saved(whole.join(first, ["name", "check", "n"]).where("doc.doc_id > first").select("doc").distinct())
    single = docs.select("doc", "text").join(copies, "doc", "left_anti").select("doc", "text", "doc.doc_id")
    anchors = single.select("doc_id", "text").mapInArrow(_anchors(width), f"anchor long, doc_id {types['doc_id']}")
    shared = saved(anchors.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                   .where("first < last").select("anchor"))
    wanted = anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    windows = saved(single.join(wanted, "doc_id").select("doc", "text", "anchors").mapInArrow(
        _candidates(width), f"window long, check long, doc {types['doc']}, at int"))
    repeats = saved(windows.groupBy("window", "check").agg(F.min("doc.doc_id").alias("first"), F.max("doc.doc_id").alias("last"))
                    .where("first < last").drop("last"))
    removed = windows.join(repeats, ["window", "check"]).where("doc.doc_id > first").select("doc", "at")
    starts = removed.groupBy("doc").agg(F.collect_set("at").alias("starts")).withColumn("copy", F.lit(None).cast("boolean"))
    gone = starts.unionByName(copies.select("doc", F.lit(None).cast("array<int>").alias("starts"), F.lit(True).alias("copy")))
    schema = (StructType().add("row", docs.schema["row"].dataType).add("text", StringType())
              .add("n_words", LongType()).add("n_removed", LongType()))
    return docs.join(saved(gone), "doc", "left").select("row", "text", "starts", "copy").mapInArrow(_cut(width), schema)


def remove_repeats(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """Cut every word covered by ``width`` consecutive words that also occur in a document of smaller id.

    One row per input row: ``doc_id, text, n_words, n_removed``. ``text`` lacks the removed words and the white
    space before each. All windows are judged on the input. Words are runs without ASCII white space and
    compared exactly. Null texts stay null and have no words; texts shorter than a window stay. Rows that repeat
    an id count as one document. Rows without an id have no place in the order and stay as they are. An empty
    table gives an empty result.
    """
    return _without_repeats(docs.select("doc_id", "text"), width).select("row.doc_id", "text", "n_words", "n_removed")


def without_repeats(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """The documents, row for row, with repeated word sequences cut from their texts; other columns unchanged."""
    return _without_repeats(docs, width).select([F.col("text" if c == "text" else f"row.`{c}`") for c in docs.columns])
