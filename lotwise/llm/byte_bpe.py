"""Byte-level BPE in linear time, by longest matches with backtracking.

An Aho-Corasick automaton over Latin-1 renderings of the tokens' bytes lists the tokens that start at
every position. The longest is taken if it is compatible with the token before it:
merging the bytes of both gives the same two tokens. Otherwise a shorter one is
tried, then the last token is taken back. A token sequence whose neighbours are all
compatible is exactly what applying the merges by rank gives.
"""

from __future__ import annotations

import base64
import hashlib
from functools import cache, lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from lotwise.llm.segments import SPACES, SegmentIds
from lotwise.llm.words import text_slices
from lotwise.session import ship_package

# The split pattern of the public rank files, with white space written out.
SPLIT = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACES}\p{{L}}\p{{N}}]+"
         rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")


class ByteBpe:
    """Encoder and decoder for a vocabulary of ``{bytes: rank}``."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pieces = dict(zip(ranks.values(), ranks.keys(), strict=True))
        self.split = regex.compile(SPLIT)
        self.automaton = ahocorasick.Automaton()
        self.single = [(ranks[bytes([b])], 1) for b in range(256)]
        for token, rank in ranks.items():
            if len(token) > 1:
                self.automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        self.automaton.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}
        self.encode_piece = lru_cache(200_000)(self._encode_piece)

    def merged(self, data: bytes) -> list[int]:
        """The definition: merge the neighbours of lowest rank until none are left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, len(self.ranks) * 2), i)
                           for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank >= len(self.ranks) * 2:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def fits(self, left: int, right: int) -> bool:
        known = self.compatible.get((left, right))
        if known is None:
            if len(self.compatible) > 1_000_000:
                self.compatible.clear()
            known = self.merged(self.pieces[left] + self.pieces[right]) == [left, right]
            self.compatible[left, right] = known
        return known

    def _encode_piece(self, data: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if data in self.ranks:
            return [self.ranks[data]]
        starts = [[self.single[b]] for b in data]
        for end, match in self.automaton.iter(data.decode("latin-1")):
            starts[end - match[1] + 1].append(match)
        closed, ids, ends = bytearray(len(data) + 1), [], [0]
        while ends[-1] < len(data):
            at = ends[-1]
            while starts[at]:
                token, size = starts[at].pop()
                if not closed[at + size] and (not ids or self.fits(ids[-1], token)):
                    ids.append(token)
                    ends.append(at + size)
                    break
            else:
                closed[at] = 1
                ends.pop()
                ids.pop()
        return ids

    def encode_segments(self, segments: list[str]) -> list[tuple]:
        """Ids of each text, which the split pattern cuts on its own."""
        return [tuple(chain.from_iterable(self.encode_piece(p.encode()) for p in self.split.findall(s)))
                for s in segments]


@cache
def _loaded(lines: bytes) -> tuple[ByteBpe, SegmentIds]:
    """One encoder per worker process; later tasks find it and its memory ready."""
    bpe = ByteBpe({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())})
    return bpe, SegmentIds(bpe.encode_segments)


def read_ranks(path: str) -> bytes:
    """The lines of a rank file: base64 of a token's bytes, a blank, its rank."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Token ids of every whole text: ``(doc_id, ids)``. Null and empty texts have no ids."""
    ship_package(docs.sparkSession)

    def encode(batches):
        _, ids_of = _loaded(ranks)
        for owner, data, offsets in text_slices(batches):
            ids, first = ids_of(data, offsets)
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([owner, lists], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {dict(docs.dtypes)['doc_id']}, ids array<int>")


def _digests(parts: pa.LargeBinaryArray, first: np.ndarray, without: int = 0) -> list[str]:
    """SHA-256 of the joined parts of each text, less the last ``without`` bytes; ``first`` is where texts begin."""
    _, at, data = parts.buffers()
    if not len(parts):
        return [hashlib.sha256().hexdigest()] * (len(first) - 1)
    edges, data = np.frombuffer(at, np.int64)[first].tolist(), memoryview(data)
    return [hashlib.sha256(data[a:max(a, b - without)]).hexdigest() for a, b in zip(edges, edges[1:], strict=False)]


def round_trip_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode and decode every whole text: ``(doc_id, n_tokens, ids_sha256, decoded_sha256)``.

    The first digest is of the decimal ids joined by commas, the second of the bytes that
    the ids decode to. Null texts are empty. Both steps run in one pass, so ids are never shuffled.
    """
    ship_package(docs.sparkSession)

    def digest(batches):
        bpe, ids_of = _loaded(ranks)
        every = range(max(bpe.pieces) + 1)
        names = pa.array([b"%d," % rank for rank in every], pa.large_binary())
        pieces = pa.array([bpe.pieces.get(rank, b"") for rank in every], pa.large_binary())
        for owner, data, offsets in text_slices(batches):
            ids, first = ids_of(data, offsets)
            shown, decoded = _digests(names.take(pa.array(ids)), first, 1), _digests(pieces.take(pa.array(ids)), first)
            yield pa.RecordBatch.from_arrays([owner, pa.array(np.diff(first)), pa.array(shown), pa.array(decoded)],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long, ids_sha256 string, decoded_sha256 string")
