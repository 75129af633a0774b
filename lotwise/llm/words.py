"""Words of whole Arrow text columns, hashed with array operations instead of a loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
_RANDOM = np.random.default_rng(20250301).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _RANDOM.copy()
_FOLDED[65:91] = _RANDOM[97:123]
STEP = np.uint64(0x9E3779B97F4A7C15)
SLICE = 1 << 20  # bytes of text whose words a task hashes at once: the arrays take about 40 times as much


def powers(n: int, base: np.uint64 = np.uint64(0xD1342543DE82EF95)) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i`` below ``n``."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(batches: Iterator[pa.RecordBatch], limit: int = 4 << 20) -> Iterator[tuple]:
    """Cut batches of ``(doc_id, text)`` into pieces of about ``limit`` text bytes: ``(ids, bytes, offsets)``.

    Memory stays bounded by the longest text; null texts are empty.
    """
    for batch in batches:
        ids = batch.column(0)
        text = pc.fill_null(batch.column(1), "").cast(pa.large_string())
        if not len(text):
            continue
        at = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
        data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
        i = 0
        while i < len(text):
            j = max(i + 1, int(np.searchsorted(at, at[i] + limit, "right")) - 1)
            yield ids.slice(i, j - i), data[at[i]:at[j]], at[i:j + 1] - at[i]
            i = j


class Words:
    """Words of a slice of texts: maximal runs of bytes other than ASCII white space.

    ``starts`` and ``ends`` are byte positions; ``first[d]`` is the index of text ``d``'s first word.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        solid = ~SPACE[data]
        begin = solid.copy()
        begin[1:] &= ~solid[:-1]
        edge = offsets[:-1][offsets[:-1] < len(data)]
        begin[edge] = solid[edge]
        stop = solid.copy()
        stop[:-1] &= begin[1:] | ~solid[1:]
        self.starts, self.ends = np.flatnonzero(begin), np.flatnonzero(stop) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)
        self._sums: dict[bool, np.ndarray] = {}
        self._solid = np.flatnonzero(solid)

    def hashes(self, fold: bool = False, prefix: int | None = None) -> np.ndarray:
        """A 64-bit hash per word; ``fold`` ignores ASCII case, ``prefix`` hashes the first bytes only."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        length = self.ends - self.starts
        at = np.cumsum(length) - length
        if fold not in self._sums:
            place = np.arange(len(self._solid)) - np.repeat(at, length)
            # A factor of its own for each place: with powers of one base, some patterns of letters cancel out.
            factors = mix(np.arange(1, int(length.max()) + 1, dtype=np.uint64) * STEP) | np.uint64(1)
            values = (_FOLDED if fold else _RANDOM)[self.data[self._solid]] * factors[place]
            self._sums[fold] = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
        if prefix:
            length = np.minimum(length, prefix)
        sums = self._sums[fold]
        return mix(sums[at + length] - sums[at] + length.astype(np.uint64))

    def documents(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def shingles(words: Words, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text index, hash)`` of every run of ``width`` words; a shorter text is one shingle of all its words."""
    docs, values = [], []
    doc = words.documents()
    for size in range(1, width + 1):
        if size < width:
            at = words.first[:-1][words.counts == size]
        else:
            at = np.arange(max(len(hashes) - width + 1, 0))
            at = at[doc[at] == doc[at + width - 1]]
        total = np.full(len(at), size, np.uint64)
        for j in range(size):
            total = mix(total * STEP + hashes[at + j])
        docs.append(doc[at])
        values.append(total)
    return np.concatenate(docs), np.concatenate(values)
