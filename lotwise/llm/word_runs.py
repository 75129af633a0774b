"""Find stretches of text that repeat a group of words over and over, and collapse them to one group.

A run is a stretch of words with a smallest period that neither neighbour continues. Every period puts a grid on a
text, wide enough that a long run cannot slip between two of its places. At each place that agrees with the one a
period later, the run is as long as the texts from both places stay alike, ahead and backwards.

How long two places stay alike is found without reading on: only suffixes at a difference cover, 6 of every 31
places, are sorted. Any two places reach such suffixes together after at most 30 words; from there on, the smallest
common prefix between both in the sorted order decides, which a sparse table of minima holds ready.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.words import Words, text_slices
from lotwise.session import ship_package

# Every distance modulo SPAN lies between two members of COVER.
SPAN = 31
COVER = np.array([0, 1, 3, 8, 12, 18])
_MEMBER = np.full(SPAN, -1)
_MEMBER[COVER] = np.arange(len(COVER))
_MEET = np.array([next(c for c in COVER if _MEMBER[(c + gap) % SPAN] >= 0) for gap in range(SPAN)])
PADDING = 3 * SPAN


class CommonPrefixes:
    """The number of words that two places of a sequence have in common from there on.

    ``line`` holds numbers of words and ends in ``PADDING`` numbers that occur nowhere else.
    """

    def __init__(self, line: np.ndarray):
        self.line = line
        places = (len(line) - SPAN - 1) // SPAN * SPAN
        at = (np.arange(0, places, SPAN)[:, None] + COVER).ravel()
        step = len(COVER)  # the sample one SPAN later
        block = [line[at + k] << 32 | line[at + k + 1] for k in range(0, SPAN + 1, 2)]
        order = np.lexsort(block[::-1])
        fresh = np.any([b[order][1:] != b[order][:-1] for b in block], axis=0)
        ranks = [np.empty(len(at), np.int64)]
        ranks[0][order] = np.concatenate([[1], 1 + np.cumsum(fresh)])
        while ranks[-1].max() < len(at):
            low = ranks[-1]
            shift = step << (len(ranks) - 1)
            later = np.zeros(len(at), np.int64)
            later[:-shift] = low[shift:]
            ranks.append(np.unique(low * (len(at) + 1) + later, return_inverse=True)[1] + 1)
        self.rank = ranks[-1] - 1
        order = np.argsort(self.rank)
        self.minima = self._sparse_table(self._between(at, order[:-1], order[1:], ranks, step))

    def _between(self, at, left, right, ranks, step) -> np.ndarray:
        """Common words of samples that are neighbours in the sorted order."""
        done = np.zeros(len(left), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            low = np.append(ranks[level], [0, -1])  # past the end, nothing is alike
            x, y = left + done, right + done
            done += np.where(low[np.minimum(x, len(at))] == low[np.where(y < len(at), y, len(at) + 1)], step << level, 0)
        common = done // step * SPAN
        live = np.arange(len(left))
        while len(live):
            live = live[self.line[at[left[live]] + common[live]] == self.line[at[right[live]] + common[live]]]
            common[live] += 1
        return common

    @staticmethod
    def _sparse_table(values: np.ndarray) -> np.ndarray:
        table = [values]
        while 2 << (len(table) - 1) <= len(values):
            half, low = 1 << (len(table) - 1), table[-1]
            table.append(np.concatenate([np.minimum(low[:-half], low[half:]), low[-half:]]))
        return np.stack(table)

    def __call__(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Common words from ``x`` and ``y`` on, for arrays of two different places each."""
        reach = (_MEET[(y - x) % SPAN] - x) % SPAN
        common = np.zeros(len(x), np.int64)
        live = np.arange(len(x))
        for t in range(SPAN):
            there = reach[live] == t
            met = live[there]
            common[met] += self._samples(x[met] + t, y[met] + t)
            live = live[~there]
            live = live[self.line[x[live] + t] == self.line[y[live] + t]]
            common[live] += 1
        return common

    def _samples(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        a, b = (self.rank[p // SPAN * len(COVER) + _MEMBER[p % SPAN]] for p in (x, y))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        return np.minimum(self.minima[level, low], self.minima[level, high - (1 << level)])


def _agreeing(line: np.ndarray, first: np.ndarray, sizes: np.ndarray, shortest: int, times: int, block: int = 1 << 20):
    """Grid places ``(place, period)`` that may lie in a run, in blocks of bounded size.

    A run holds ``shortest - period`` or more places that agree with the one a period later, and ``(times - 1) * period``
    or more. So one of them is on a grid of that width, with half of them ahead of it or half behind.
    """
    periods = np.where(sizes >= shortest, sizes // times, 0)
    owner = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(owner)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    width = np.maximum(shortest - period, (times - 1) * period)
    places = -(-(sizes[owner] - period) // width)
    total = np.cumsum(places)
    i = 0
    while i < len(owner):
        j = max(i + 1, int(np.searchsorted(total, (total[i - 1] if i else 0) + block, "right")))
        count = places[i:j]
        number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        p = np.repeat(period[i:j], count)
        at = np.repeat(first[owner[i:j]], count) + number * np.repeat(width[i:j], count)
        same = line[at] == line[at + p]
        at, p = at[same], p[same]
        some = max(1, (shortest - shortest // times) // 2)
        ahead, behind = np.ones(len(at), bool), np.ones(len(at), bool)
        for t in range(1, some):
            ahead[ahead] = line[at[ahead] + t] == line[at[ahead] + p[ahead] + t]
            behind[behind] = line[at[behind] - t] == line[at[behind] + p[behind] - t]
        yield at[ahead | behind], p[ahead | behind]
        i = j


def find_runs(line: np.ndarray, first: np.ndarray, sizes: np.ndarray, shortest: int, times: int) -> np.ndarray:
    """All runs of many texts: rows ``(start, length, period)`` in order of start, then period.

    ``line`` holds the texts' words as numbers, each text followed by a number of its own, then ``PADDING`` more;
    text ``d`` has ``sizes[d]`` words from ``first[d]`` on.
    """
    hit = np.zeros(len(sizes), bool)
    for at, _ in _agreeing(line, first, sizes, shortest, times):
        hit[np.searchsorted(first, at, "right") - 1] = True
    if not hit.any():
        return np.zeros((0, 3), np.int64)
    # Only texts that may hold a run are sorted.
    part = np.append(np.repeat(hit, sizes + 1), np.ones(PADDING, bool))
    back_to = np.flatnonzero(part)
    some, sizes = line[part], sizes[hit]
    first = np.cumsum(sizes + 1) - sizes - 1
    body = len(some) - PADDING
    ahead, behind = CommonPrefixes(some), CommonPrefixes(np.concatenate([some[:body][::-1], some[body:]]))
    found = [np.zeros((0, 3), np.int64)]
    for at, p in _agreeing(some, first, sizes, shortest, times):
        before = behind(body - at, body - at - p)
        length = before + ahead(at, at + p) + p
        long = length >= np.maximum(shortest, times * p)
        found.append(np.unique(np.stack([at - before, length, p], 1)[long], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # Multiples of a run's period give the same stretch again.
    runs = runs[np.append(True, np.any(runs[1:, :2] != runs[:-1, :2], axis=1))[:len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    runs[:, 0] = back_to[runs[:, 0]]
    return runs


def _numbered(words: Words) -> np.ndarray:
    """The words of a slice as numbers, equal for equal words, each text and the end followed by numbers of their own."""
    length = words.ends - words.starts
    solid = np.zeros(len(words.data) + 1, np.int8)
    solid[words.starts] += 1
    np.subtract.at(solid, words.ends, 1)
    letters = words.data[np.cumsum(solid[:-1], dtype=np.int8) > 0]
    column = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(length), [None, pa.py_buffer(np.concatenate([[0], np.cumsum(length)])), pa.py_buffer(letters)])
    texts = len(words.counts)
    line = np.arange(len(length), len(length) + len(length) + texts + PADDING)
    line[np.arange(len(length)) + words.documents()] = column.dictionary_encode().indices.to_numpy()
    return line


def _joined(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one blank."""
    data, texts = words.data.copy(), len(words.counts)
    kept, owner = np.flatnonzero(keep), words.documents()[keep]
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.starts[kept]] += 1
    np.subtract.at(inside, words.ends[kept], 1)
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    blank = words.ends[kept[:-1][owner[1:] == owner[:-1]]]
    data[blank], inside[blank] = 32, True
    size = np.bincount(owner, words.ends[kept] - words.starts[kept], texts).astype(np.int64)
    size += np.maximum(np.bincount(owner, minlength=texts) - 1, 0)
    return pa.LargeStringArray.from_buffers(texts, pa.py_buffer(np.concatenate([[0], np.cumsum(size)])), pa.py_buffer(data[inside]))


def collapse_runs(docs: DataFrame, shortest: int = 24, times: int = 3) -> DataFrame:
    """Find all runs of words in every whole text, and keep only the first period of each.

    A run counts if it has ``shortest`` words or more and repeats its smallest period ``times`` (2 at least) times or more. One row
    per input row: ``doc_id``, ``runs`` with ``start`` (number of the first word, from 0), ``length`` and ``period`` in
    order of start, then period, and ``text``, the words that stay joined by blanks. Words are
    maximal runs of characters other than ASCII white space and compared exactly. Null and empty texts have no runs
    and an empty text. Repeated rows and null ids stay; other columns are ignored. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)

    def collapse(batches):
        for ids, data, offsets in text_slices(batches):
            words = Words(data, offsets)
            first = words.first[:-1] + np.arange(len(ids))
            runs = find_runs(_numbered(words), first, words.counts, shortest, times)
            owner = np.searchsorted(first, runs[:, 0], "right") - 1
            start = runs[:, 0] - owner
            edge = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(edge, start + runs[:, 2], 1)
            np.subtract.at(edge, start + runs[:, 1], 1)
            places = pa.StructArray.from_arrays([pa.array(start - words.first[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
                                                ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(ids) + 1)).astype(np.int32)), places)
            yield pa.RecordBatch.from_arrays([ids, lists, _joined(words, np.cumsum(edge[:-1]) == 0).cast(pa.string())],
                                             ["doc_id", "runs", "text"])

    return docs.select("doc_id", "text").mapInArrow(
        collapse, f"doc_id {dict(docs.dtypes)['doc_id']}, runs array<struct<start: long, length: long, period: long>>, text string")


def run_report(collapsed: DataFrame) -> DataFrame:
    """What :func:`collapse_runs` found, in numbers: one row per row.

    ``doc_id, n_runs``; ``start, length, period, exponent_milli`` of the run that repeats most often (the first of equal
    ones; all null without runs); ``runs_sha256``, a digest of all runs as lines ``start,length,period``;
    and ``collapsed_sha256`` of the text that stays.
    """
    # Length / period, compared without rounding.
    most = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return collapsed.select(
        "doc_id", "text", F.size("runs").cast("long").alias("n_runs"), most.alias("most"), F.array_join(lines, "").alias("lines")).select(
        "doc_id", "n_runs", "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
