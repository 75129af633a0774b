"""Pack tokenized documents into sequences of fixed length by cutting-stock column generation.

Pieces are counted by length class. A linear program over patterns (how many pieces of each
class share a sequence) minimises the number of sequences; a knapsack program prices new
patterns until none helps. Rounded pattern counts become a small assignment table, and the
pieces, ranked within their class, are joined to it. Only the length histogram, of fixed size,
reaches the driver program.
"""

from __future__ import annotations

import zlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.segments import SegmentIds
from lotwise.llm.tables import saved
from lotwise.llm.words import text_slices
from lotwise.session import ship_package

LENGTH = 2048
CUT = 512  # what is left of a document after whole sequences is cut at a multiple of this
UNIT = 8   # length classes are this wide
SALTS = 256


@cache
def _loaded(tokenizer: str) -> SegmentIds:
    """One tokenizer per worker process; later tasks find it and its memory ready."""
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer)
    model.encode_special_tokens = True
    return SegmentIds(lambda texts: [tuple(e.ids) for e in model.encode_batch_fast(texts, add_special_tokens=False)])


def pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = LENGTH, cut: int = CUT) -> DataFrame:
    """Tokenize every whole text, append ``end_id`` and cut: one row per piece.

    ``tokenizer`` is the JSON text of a ``tokenizers`` model. Columns: ``doc_id, start, length,
    ids_crc32, doc_tokens``. Null and empty texts are the single token ``end_id``.
    """
    ship_package(docs.sparkSession)

    def encode(batches):
        import os
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ids_of = _loaded(tokenizer)
        for docs_of, data, offsets in text_slices(batches):
            owner, starts, sizes, sums, totals = [], [], [], [], []
            found, first = ids_of(data, offsets)
            found = np.insert(found, first[1:], end_id).astype("<u4")
            first = first + np.arange(len(first))
            for i, (low, high) in enumerate(zip(first.tolist(), first[1:].tolist(), strict=False)):
                ids, n = found[low:high], high - low
                edges = [*range(0, n, length), n]
                if n % length > cut and n % cut:
                    edges.insert(-1, n - n % cut)
                for a, b in zip(edges, edges[1:], strict=False):
                    owner.append(i)
                    starts.append(a)
                    sizes.append(b - a)
                    sums.append(zlib.crc32(ids[a:b]))
                    totals.append(n)
            yield pa.RecordBatch.from_arrays(
                [docs_of.take(pa.array(owner, pa.int64())), *(pa.array(c, pa.int64()) for c in (starts, sizes, sums, totals))],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def _best_pattern(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable pattern: widths 1, 2, ... with these prices in one sequence of ``len(prices)`` units."""
    n = len(prices)
    best, taken = np.zeros(n + 1), np.zeros(n + 1, int)
    for room in range(1, n + 1):
        values = prices[:room] + best[room - 1::-1]
        taken[room] = values.argmax() + 1
        best[room] = values[taken[room] - 1]
    pattern, room = np.zeros(n, int), n
    while room:
        pattern[taken[room] - 1] += 1
        room -= taken[room]
    return best[n], pattern


def cutting_stock(demand: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Cover ``demand[w - 1]`` pieces of ``w`` units with few sequences of ``len(demand)`` units.

    Returns ``(times, pattern)`` pairs whose sum is at least the demand. The linear program is solved by
    the revised simplex method; what rounding leaves is filled largest first.
    """
    n = len(demand)
    asked = np.flatnonzero(demand)
    base = np.diag(n // (asked + 1)).astype(float)
    times = demand[asked] / base.diagonal()
    for _ in range(40 * n):
        prices = np.zeros(n)
        prices[asked] = np.maximum(np.linalg.solve(base.T, np.ones(len(asked))), 0)
        value, pattern = _best_pattern(prices)
        if value <= 1.0005:  # the program is then within 0.05 % of its bound
            break
        pattern[prices <= 0] = 0
        move = np.linalg.solve(base, pattern[asked])
        ratio = np.where(move > 1e-9, np.maximum(times, 0) / np.maximum(move, 1e-9), np.inf)
        out = int(ratio.argmin())
        times = times - ratio[out] * move
        base[:, out], times[out] = pattern[asked], ratio[out]
    patterns = np.zeros((len(asked), n), int)
    patterns[:, asked] = base.T
    plan, left = [], demand.astype(int).copy()
    for count, pattern in zip(np.floor(times + 1e-6).astype(int), patterns, strict=True):
        if count > 0 and pattern.any():
            plan.append((int(count), pattern))
            left -= count * pattern
    left = np.maximum(left, 0)
    while left.any():
        pattern, room = np.zeros(n, int), n
        for w in range(n, 0, -1):
            pattern[w - 1] = min(left[w - 1], room // w)
            room -= pattern[w - 1] * w
        count = int((left[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((count, pattern))
        left -= count * pattern
    return plan


def pack(found: DataFrame, length: int = LENGTH, unit: int = UNIT) -> DataFrame:
    """Assign pieces to sequences: the input with ``sequence_id`` and ``offset``, which has no gaps.

    Pieces of equal length are interchangeable; ties are ranked by id and start. A class
    that holds many pieces is ranked in salted parts. An empty table gives an empty result.
    """
    spark = found.sparkSession
    found = found.withColumn("class", F.ceil(F.col("length") / unit).cast("int")).withColumn(
        "salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(SALTS)).cast("int"))
    sizes = saved(found.groupBy("class", "salt").count())
    demand = np.zeros(length // unit, int)
    for row in sizes.groupBy("class").agg(F.sum("count").alias("n")).collect():
        demand[row["class"] - 1] = row["n"]
    rows, used, sequence = [], np.zeros(len(demand), int), 0
    for count, pattern in cutting_stock(demand) if demand.any() else []:
        before = 0
        for w in np.flatnonzero(pattern)[::-1]:
            rows.append((int(w) + 1, int(used[w]), int(used[w] + count * pattern[w]), int(pattern[w]), sequence, before))
            used[w] += count * pattern[w]
            before += int(pattern[w])
        sequence += count
    plan = spark.createDataFrame(rows, "class int, low long, high long, each long, first long, before long")
    earlier = Window.partitionBy("class").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("class", "salt", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("skip"))
    rank = F.row_number().over(Window.partitionBy("class", "salt").orderBy("doc_id", "start", "ids_crc32")) - 1
    ranked = found.withColumn("rank", rank).join(F.broadcast(sizes), ["class", "salt"]).withColumn(
        "rank", F.col("rank") + F.col("skip"))
    placed = ranked.join(F.broadcast(plan), "class").where("rank >= low AND rank < high")
    place = F.col("rank") - F.col("low")
    placed = placed.select(*(c for c in found.columns if c not in ("class", "salt")),
                           (F.col("first") + F.floor(place / F.col("each"))).alias("sequence_id"),
                           (F.col("before") + place % F.col("each")).alias("slot"))
    ahead = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0))).drop("slot")


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Tokenize, cut and pack all documents; see :func:`pieces` and :func:`pack`."""
    return pack(saved(pieces(docs, tokenizer)))
