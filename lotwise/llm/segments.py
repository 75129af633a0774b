"""Cut texts where no tokenizer's split pattern can join two pieces, and remember the ids of each cut."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa

from lotwise.llm.words import SPACE

#: Unicode white space, as the split patterns of the public tokenizers mean it.
SPACES = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_WIDE = [int.from_bytes(chr(c).encode()) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]

_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK[[c for c in range(33, 127) if not chr(c).isalnum()]] = True


def segment_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where segments begin in the UTF-8 bytes of many texts.

    They begin with each text, at ASCII white space after a word, and at ASCII punctuation after an ASCII letter.
    """
    space = SPACE[data]
    begin = space.copy()
    begin[1:] &= ~space[:-1]
    at = np.flatnonzero(begin)
    at = at[(at > 1) & (data[at - 1] > 127)]
    two = data[at - 2].astype(np.int64) << 8 | data[at - 1]
    three = data[at - 3].astype(np.int64) << 16 | two
    begin[at[np.isin(two, _WIDE) | np.isin(three, _WIDE)]] = False
    begin[1:] |= _MARK[data[1:]] & _LETTER[data[:-1]]
    begin[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
    return np.flatnonzero(begin)


class SegmentIds:
    """Token ids of many texts at once, by segment: white space with the word after it, or punctuation.

    ``encode`` turns a list of unknown segments into tuples of ids. Two
    generations of at most ``limit`` segments, none of them long, bound the memory; frequent segments stay.
    """

    def __init__(self, encode: Callable[[list[str]], list[tuple]], limit: int = 400_000, longest: int = 200):
        self.encode, self.limit, self.longest = encode, limit, longest
        self.new: dict[str, tuple] = {}
        self.old: dict[str, tuple] = {}

    def _known(self, segments: list[str]) -> list[tuple]:
        """One tuple of ids for each of these distinct segments."""
        found = {s: self.new[s] if s in self.new else self.old.get(s) for s in segments}
        fresh = [s for s, ids in found.items() if ids is None]
        found.update(zip(fresh, self.encode(fresh), strict=True))
        kept = {s: ids for s, ids in found.items() if len(s) <= self.longest}
        if len(self.new) + len(kept) > self.limit:
            self.old, self.new = self.new, {}
        self.new.update(kept)
        return list(found.values())

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the place of each text's first id (one more place than texts)."""
        starts = segment_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        column = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data))
        coded = column.dictionary_encode()
        known = self._known(coded.dictionary.to_pylist())
        sizes = np.fromiter(map(len, known), np.int64, len(known))
        ids = np.fromiter(chain.from_iterable(known), np.uint32)
        which = coded.indices.to_numpy()
        length = sizes[which]
        place = np.concatenate([[0], np.cumsum(length)])
        shift = (np.cumsum(sizes) - sizes)[which] - place[:-1]
        return ids[np.repeat(shift, length) + np.arange(place[-1])], place[np.searchsorted(starts, offsets)]
