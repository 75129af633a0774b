"""Similarity join of documents on word shingles, bounded by counts of hashed groups.

All shingles have one global order: those in sparsely filled ranges of hashes first. If two sets are similar enough,
so much of them is common that the first few shingles of each, by that order, already share one. Only these
are index keys, and no pair is lost. A document that differs from a large family of copies has enough shingles of its own
to fill its keys, so it is not compared with the family.

Each document is also a point of group counts. The sum of the smaller coordinates of two points bounds their overlap from
above and discards most false candidates, first on few coordinates, then on many; the rest are
verified on whole sets.

Equal sets are collapsed first. Inside an index entry, documents are compared with
the entry's smallest one, and only entries that still span several components are compared
further, so a large group of near copies costs about one comparison per copy and entry.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.tables import across, components, saved
from lotwise.llm.words import SLICE, STEP, Words, mix, shingles, text_slices
from lotwise.session import ship_package

AXES = 128
COARSE = 32
RANGES = 1 << 19


def _range(h: np.ndarray) -> np.ndarray:
    """The range of hashes that each hash lies in."""
    return (h >> np.uint64(64 - RANGES.bit_length() + 1)).astype(np.int64)


def _sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles per text, in order of text: ``(text, hash)``."""
    words = Words(data, offsets)
    doc, h = shingles(words, words.hashes(fold=True), width)
    order = np.lexsort((h, doc))
    doc, h = doc[order], h[order]
    fresh = np.ones(len(h), bool)
    fresh[1:] = (h[1:] != h[:-1]) | (doc[1:] != doc[:-1])
    return doc[fresh], h[fresh]


def _digests(at: np.ndarray, h: np.ndarray, n: int) -> np.ndarray:
    """Order-free digests of the hashes at each of ``n`` places; the sums are exact in doubles."""
    high = np.bincount(at, (h >> np.uint64(32)).astype(float), n).astype(np.uint64)
    low = np.bincount(at, (h & np.uint64(0xFFFFFFFF)).astype(float), n).astype(np.uint64)
    return mix(mix(high) + low * STEP)


def _filled(docs: DataFrame, width: int) -> np.ndarray:
    """How many shingles of all documents lie in each range of hashes; the table has a fixed size."""

    def count(batches):
        total = np.zeros(RANGES, np.int64)
        for _, data, offsets in text_slices(batches, SLICE):
            total += np.bincount(_range(_sets(data, offsets, width)[1]), minlength=RANGES)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["range", "n"])

    sums = docs.select("doc_id", "text").mapInArrow(count, "range long, n long").groupBy("range").agg(F.sum("n").alias("n")).toArrow()
    filled = np.zeros(RANGES, np.int64)
    filled[sums["range"].to_numpy()] = sums["n"].to_numpy()
    return filled


def _points(width: int, percent: int, filled: np.ndarray):
    """Per document: set size, digests, index keys in their global order, and counts of groups."""

    def index(batches):
        for ids, data, offsets in text_slices(batches, SLICE):
            n = len(ids)
            doc, h = _sets(data, offsets, width)
            size = np.bincount(doc, minlength=n)
            counts = np.bincount(doc * AXES + (h % np.uint64(AXES)).astype(np.int64), minlength=n * AXES)
            order = np.lexsort((h, filled[_range(h)], doc))
            rank = np.arange(len(h)) - (np.cumsum(size) - size)[doc]
            # A similar set holds this share of the document's shingles, so it cannot miss one more than the others.
            first = rank <= (size - -(-percent * size // 100))[doc]
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc[first], np.arange(n + 1)).astype(np.int32)),
                                             pa.array(h[order][first].view(np.int64)))
            coarse = counts.reshape(n, AXES // COARSE, COARSE).sum(1).ravel()
            points = [pa.ListArray.from_arrays(pa.array(np.arange(0, len(c) + 1, len(c) // n, np.int32)), pa.array(c.astype(np.int32)))
                      for c in (counts, coarse)]
            same = pa.array(_digests(doc, h, n).view(np.int64)), pa.array(_digests(doc, mix(h + STEP), n).view(np.int64))
            yield pa.RecordBatch.from_arrays([ids, pa.array(size), *same, lists, *points],
                                             ["doc_id", "n_shingles", "digest", "check", "keys", "counts", "coarse"])

    return index


def _shingle_sets(width: int):
    def collect(batches):
        for ids, data, offsets in text_slices(batches, SLICE):
            doc, h = _sets(data, offsets, width)
            at = np.searchsorted(doc, np.arange(len(ids) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(pa.array(at), pa.array(h.view(np.int64)))],
                                             ["doc_id", "shingles"])

    return collect


def _verified(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The candidate pairs ``(a, b)`` whose whole shingle sets are similar enough."""
    ids = saved(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    kind = dict(docs.dtypes)["doc_id"]
    sets = saved(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi")
                 .mapInArrow(_shingle_sets(width), f"doc_id {kind}, shingles array<long>"))
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b"))
    common = F.size(F.array_intersect("x", "y"))
    return saved(both.where(common * 100 >= percent * (F.size("x") + F.size("y") - common)).select("a", "b"))


def _may_overlap(percent: int):
    """Whether group counts ``p`` and ``q`` leave room for enough common shingles."""
    bound = F.aggregate(F.zip_with("p", "q", lambda x, y: F.least(x, y)), F.lit(0), lambda s, x: s + x)
    total = F.aggregate(F.zip_with("p", "q", lambda x, y: x + y), F.lit(0), lambda s, x: s + x)
    return bound * (100 + percent) >= percent * total


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by shingle sets with a Jaccard similarity of ``percent`` or more.

    One row per input row: ``doc_id, n_shingles, component_id``. Words are runs without ASCII white space,
    compared without ASCII case; a text with fewer than ``width`` words is one shingle.
    Texts without words, null ones included, have no shingles and link with nothing. Repeated rows
    share a component. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    kind = dict(docs.dtypes)["doc_id"]
    points = saved(docs.select("doc_id", "text").mapInArrow(
        _points(width, percent, _filled(docs, width)), f"doc_id {kind}, n_shingles long, digest long, check long, keys array<long>, counts array<int>, coarse array<int>"))
    equal = saved(points.where("n_shingles > 0").groupBy("digest", "check").agg(F.min("doc_id").alias("first"),
                                                                               F.count("*").alias("n")).where("n > 1"))
    copies = saved(points.select("doc_id", "digest", "check").join(equal, ["digest", "check"])
                   .where("doc_id <> first").select("doc_id", "first"))
    single = points.join(copies, "doc_id", "left_anti")
    keys = single.select("doc_id", "n_shingles", F.posexplode("keys").alias("rank", "key"))
    shared = saved(keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.min("n_shingles").alias("least"))
                   .where("low < high").select("key", "least"))
    # The first key that a similar pair shares has its whole overlap behind it, which even the smallest partner needs.
    members = saved(keys.join(shared, "key").where(f"(n_shingles - rank) * {100 + percent} >= {percent} * (n_shingles + least)")
                    .select("key", "doc_id"))
    pivots = members.groupBy("key").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")).where("pivot < last")
    members = saved(members.join(pivots.select("key", "pivot"), "key"))
    counts = saved(single.join(members.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "counts", "coarse"))

    def bounded(pairs: DataFrame) -> DataFrame:
        p = counts.select(F.col("doc_id").alias("a"), F.col("counts").alias("p"))
        q = counts.select(F.col("doc_id").alias("b"), F.col("counts").alias("q"))
        return saved(pairs.join(p, "a").join(q, "b").where(_may_overlap(percent)).select("a", "b"))

    tested = bounded(members.where("doc_id <> pivot").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct())
    links = _verified(docs, tested, width, percent)
    points_of = counts.select(F.col("doc_id").alias("id"), F.col("coarse").alias("point"))
    rest = bounded(across(members.withColumnRenamed("doc_id", "id"), components(links), points_of, _may_overlap(percent))
                 .join(tested, ["a", "b"], "left_anti"))
    if not rest.isEmpty():
        links = links.unionByName(_verified(docs, rest, width, percent))
    found = components(links.unionByName(copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))))
    return (points.select("doc_id", "n_shingles").join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that link to one of smaller id, all columns unchanged."""
    dropped = saved(similar_groups(docs, width, percent).where("doc_id <> component_id").select("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
