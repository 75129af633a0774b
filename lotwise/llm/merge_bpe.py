"""BPE encoding in linear time from a table of compatible neighbours, and decoding by offsets.

The tokenizer file lists merges in the order in which they are applied. A text's ids are the one row of tokens whose
neighbours are all compatible: no merge ever joins the end of one to the start of the next. An
Aho-Corasick automaton finds the longest token at every place. The encoder takes the longest one that is compatible with the
token before it, falls back to that token's prefixes, and steps back when none fits, never trying a place twice.
All tokens' bytes lie in one array, and an offset per id says where.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import cache
from hashlib import sha256
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from lotwise.llm.segments import SPACES, SegmentIds
from lotwise.llm.words import text_slices
from lotwise.session import ship_package

# How byte-level tokenizers cut text before merging, with Unicode white space written out.
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACES}\p{{L}}\p{{N}}]+"
                      rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
NEVER = 1 << 60


def byte_letters() -> str:
    """The letter that stands for each byte in a tokenizer file: itself if printable, else one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return "".join(chr(b if b in shown else next(hidden)) for b in range(256))


class MergeBpe:
    """Encoder and decoder for the JSON text of a byte-level tokenizer."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        model, before = spec["model"], spec["pre_tokenizer"]
        plain = (model["type"] == "BPE" and before["type"] == "ByteLevel" and before["use_regex"]
                 and not (before["add_prefix_space"] or spec["normalizer"] or model["dropout"] or model["ignore_merges"]))
        if not plain or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        self.letters, ids = byte_letters(), model["vocab"]
        self.added = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        self.marks = re.compile(b"|".join(re.escape(m) for m in sorted(self.added, key=len, reverse=True)) or b"(?!)")
        self._learn(ids, [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]])
        pieces = {i: bytes(map(self.letters.index, t)) for t, i in ids.items()} | {i: m for m, i in self.added.items()}
        every = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.bytes = np.frombuffer(b"".join(every), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(p) for p in every])])
        self.ids_of = SegmentIds(self.encode_segments)

    def _learn(self, ids: dict[str, int], merges: list[tuple[str, str]]) -> None:
        """Fill the tables: merge ranks, both edges and the longest prefix of each token, and the automaton."""
        self.rank = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        # The parts at a token's end (or start), outermost first, each with the rank of the merge that uses it up.
        self.ends = {i: [(i, NEVER)] for i in ids.values()}
        self.starts = {i: [(i, NEVER)] for i in ids.values()}
        self.compatible: dict[tuple[int, int], bool] = {}
        usable = {t: ids[t] for t in self.letters}
        for rank, (a, b) in enumerate(merges):
            left, right, joined = ids[a], ids[b], ids[a + b]
            # Other merges may tear a token's letters apart first. Then it never comes up.
            if a in usable and b in usable and a + b not in usable and not self._joins(left, right, rank):
                usable[a + b] = joined
                self.ends[joined] += [(right, rank), *self.ends[right][1:]]
                self.starts[joined] += [(left, rank), *self.starts[left][1:]]
        self.size = {i: len(t) for t, i in usable.items()}
        self.shorter = {i: next((usable[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in usable), -1)
                        for t, i in usable.items()}
        self.single = [usable[t] for t in self.letters]
        self.automaton = ahocorasick.Automaton()
        for token, i in usable.items():
            self.automaton.add_word(token, (i, len(token) - 1))
        self.automaton.make_automaton()

    def _joins(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether a merge ranked before ``until`` joins the end of one token to the start of the next.

        It does if it comes before the merges that use up its two parts; of equal merges, the left one comes first.
        """
        return any(rank < min(used, until) and rank <= taken
                   for a, used in self.ends[left] for b, taken in self.starts[right]
                   if (rank := self.rank.get((a, b))) is not None)

    def fits(self, left: int, right: int) -> bool:
        """The table of compatible neighbours, filled as pairs come up."""
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) > 1_000_000:
                self.compatible.clear()
            known = self.compatible[left, right] = not self._joins(left, right)
        return known

    def encode_word(self, word: str) -> array:
        """Ids of one piece of text between cuts."""
        data = word.encode()
        longest = array("i", map(self.single.__getitem__, data))
        for end, (token, back) in self.automaton.iter(data.decode("latin-1").translate(self.letters)):
            longest[end - back] = token  # ends only grow, so the longest comes last
        dead, ids, at = bytearray(len(data) + 1), array("i"), 0
        token = longest[0]
        while at < len(data):
            while token >= 0 and (dead[at + self.size[token]] or (ids and not self.fits(ids[-1], token))):
                token = self.shorter[token]
            if token >= 0:
                ids.append(token)
                at += self.size[token]
                token = longest[at] if at < len(data) else -1
            else:
                dead[at] = 1
                token = ids.pop()
                at -= self.size[token]
        return ids

    def encode_segments(self, segments: list[str]) -> list[tuple]:
        """Ids of each text, cut into words on its own."""
        return [tuple(chain.from_iterable(map(self.encode_word, WORDS.findall(s)))) for s in segments]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the place of each text's first id (one more place than texts).

        Added tokens are found first; the text around them is encoded on its own.
        """
        found = [(m.start(), m.end(), self.added[m.group()]) for m in self.marks.finditer(memoryview(data))]
        found = [(a, b, i) for a, b, i in found if np.searchsorted(offsets, a, "right") == np.searchsorted(offsets, b, "left")]
        if not found:
            return self.ids_of(data, offsets)
        begin, end, mark = np.array(found).T
        cuts = np.unique(np.concatenate([offsets, begin, end]))
        ids, first = self.ids_of(data, cuts)
        at, after = first[np.searchsorted(cuts, begin)], first[np.searchsorted(cuts, end)]
        ids[at] = mark
        inside = np.zeros(len(ids) + 1, np.int64)
        inside[at + 1] += 1
        inside[after] -= 1
        keep = np.cumsum(inside[:-1]) == 0
        return ids[keep], np.concatenate([[0], np.cumsum(keep)])[first[np.searchsorted(cuts, offsets)]]

    def decode(self, ids: np.ndarray, block: int = 1 << 20) -> bytes:
        """The bytes that ids stand for, in blocks of bounded memory."""
        out = []
        for i in range(0, len(ids), block):
            low, high = self.offsets[ids[i:i + block]], self.offsets[ids[i:i + block].astype(np.int64) + 1]
            length = high - low
            shift = low - (np.cumsum(length) - length)
            out.append(self.bytes[np.repeat(shift, length) + np.arange(length.sum())].tobytes())
        return b"".join(out)


@cache
def _loaded(tokenizer: str) -> MergeBpe:
    """One encoder per worker process; later tasks find it and its memory ready."""
    return MergeBpe(tokenizer)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every whole text: ``(doc_id, ids)``.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer. No special tokens are added, but those written in
    a text are taken as such. Null and empty texts have no ids. Repeated rows and null ids stay; other
    columns are ignored. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)

    def encode(batches):
        bpe = _loaded(tokenizer)
        for owner, data, offsets in text_slices(batches):
            ids, first = bpe.encode(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [owner, pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids.astype(np.int32)))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {dict(docs.dtypes)['doc_id']}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """The texts of rows ``(doc_id, ids)``: ``(doc_id, text)``. Bytes that are not UTF-8 become U+FFFD; null ids give an empty text."""
    ship_package(encoded.sparkSession)

    def decode(batches):
        bpe = _loaded(tokenizer)
        for batch in batches:
            texts = [bpe.decode(i.values.to_numpy() if i.is_valid else np.zeros(0, np.int32)).decode(errors="replace")
                     for i in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {dict(encoded.dtypes)['doc_id']}, text string")


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode every whole text in one pass: ``(doc_id, n_tokens, ids_sha256, decoded_sha256)``.

    The first digest is of the ids as little-endian unsigned 32-bit integers, the second of the decoded text in
    UTF-8. Rows are treated as in :func:`encode_texts`.
    """
    ship_package(docs.sparkSession)

    def digest(batches):
        bpe = _loaded(tokenizer)
        for owner, data, offsets in text_slices(batches):
            ids, first = bpe.encode(data, offsets)
            ids = ids.astype("<u4")
            text = memoryview(bpe.decode(ids))
            size = np.concatenate([[0], np.cumsum(np.diff(bpe.offsets)[ids])])[first]
            yield pa.RecordBatch.from_arrays(
                [owner, pa.array(np.diff(first)), pa.array([sha256(ids[a:b]).hexdigest() for a, b in pairwise(first)]),
                 pa.array([sha256(text[a:b]).hexdigest() for a, b in pairwise(size)])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long, ids_sha256 string, decoded_sha256 string")
