"""Near-duplicate embeddings by lattice hashing.

Random projections map vectors to points that are decoded to the E8 lattice, the densest packing in
eight dimensions. Two lattice points name a cell of a table. Each vector enters its own cell and
the cells of the next best points of the other coset. Vectors that share a cell in any table are compared
exactly. Links always lie within one component, so every component is then compared as a whole,
in blocks, to count all its links without listing them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.tables import across, components, saved
from lotwise.llm.words import STEP, mix
from lotwise.session import ship_package

TABLES = 40
SCALE = 1.5
BLOCK = 2000


def decode(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 point of each row of eight numbers, and the nearest of the other coset; both doubled."""
    points = []
    for shift in (0.0, 0.5):
        y = x - shift
        r = np.rint(y)
        off = y - r
        worst = np.abs(off).argmax(1)
        odd = np.flatnonzero(r.sum(1).astype(np.int64) & 1)
        r[odd, worst[odd]] += np.where(off[odd, worst[odd]] >= 0, 1, -1)
        points.append(r + shift)
    near = ((x - points[0]) ** 2).sum(1) <= ((x - points[1]) ** 2).sum(1)
    best, other = np.where(near[:, None], *points), np.where(near[:, None], *points[::-1])
    return (2 * best).astype(np.int64), (2 * other).astype(np.int64)


def _names(points: np.ndarray, salt: int) -> np.ndarray:
    total = np.full(len(points), salt, np.uint64)
    for column in points.T:
        total = mix(total * STEP + column.astype(np.uint64))
    return total


def _cells(tables: int):
    def emit(batches):
        for batch in batches:
            x = np.stack(batch.column(1).to_numpy(zero_copy_only=False)) if len(batch) else np.zeros((0, 1))
            x = np.asarray(x, float)
            x /= np.linalg.norm(x, axis=1)[:, None]
            for table in range(tables):
                random = np.random.default_rng([table, x.shape[1]]).normal(size=(2, x.shape[1], 8)) / SCALE
                first, second = decode(x @ random[0]), decode(x @ random[1])
                for a in first:
                    for b in second:
                        key = mix(_names(a, 2 * table) * STEP + _names(b, 2 * table + 1))
                        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(key.view(np.int64))], ["id", "key"])

    return emit


def _close(left: str, right: str, least: float):
    """Cosine of two array columns in double precision, compared with ``least``."""
    dot = lambda p, q: F.aggregate(F.zip_with(p, q, lambda a, b: a.cast("double") * b.cast("double")), F.lit(0.0),
                                   lambda s, v: s + v)
    return dot(left, right) >= least * F.sqrt(dot(left, left) * dot(right, right))


def _count(least: float):
    def links(part: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(part["embedding"]).astype(float)
        x /= np.linalg.norm(x, axis=1)[:, None]
        own = (part["block"] == part["home"]).to_numpy()
        weight = part["n"].to_numpy()
        counts = np.zeros(int(own.sum()), np.int64)
        facing = (part["home"] == part["other"]).to_numpy()
        near, gains = x[facing], weight[facing]
        for at in range(0, len(counts), 500):
            counts[at:at + 500] = (x[own][at:at + 500] @ near.T >= least) @ gains
        return pd.DataFrame({"id": part["id"][own], "links": counts})

    return links


def similar_vectors(vectors: DataFrame, least: float = 0.9, tables: int = TABLES) -> DataFrame:
    """Links between vectors whose cosine is ``least`` or more.

    ``vectors`` holds ``vec_id`` and ``embedding``. One row per input row: ``vec_id, n_links, component_id,
    kept``. Equal vectors link. Null, empty and zero vectors, and those with null or non-finite parts,
    link with nothing. Vectors of different lengths never link. An empty table gives an empty result.
    """
    ship_package(vectors.sparkSession)
    kind = dict(vectors.dtypes)["vec_id"]
    usable = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(
        "embedding", lambda v: v != 0)
    good = vectors.select("vec_id", "embedding").where(usable)
    classes = saved(good.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")))
    sizes = [r[0] for r in classes.select(F.size("embedding")).distinct().collect()]
    cells = None
    for size in sizes:
        part = classes.where(F.size("embedding") == size).select("id", "embedding").mapInArrow(
            _cells(tables), f"id {kind}, key long")
        cells = part if cells is None else cells.unionByName(part)
    if cells is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                              F.lit(True).alias("kept"))
    shared = saved(cells.groupBy("key").agg(F.min("id").alias("pivot"), F.max("id").alias("last"))
                   .where("pivot < last").select("key", "pivot"))
    members = saved(cells.join(shared, "key"))

    def verified(pairs: DataFrame) -> DataFrame:
        x = classes.select(F.col("id").alias("a"), F.col("embedding").alias("x"))
        y = classes.select(F.col("id").alias("b"), F.col("embedding").alias("y"))
        both = saved(pairs).join(x, "a").join(y, "b").where(F.size("x") == F.size("y"))
        return saved(both.where(_close("x", "y", least)).select("a", "b"))

    links = verified(members.where("id <> pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct())
    links = saved(links.unionByName(verified(across(members, components(links)))))
    found = saved(components(links))
    counts = _links_within(classes, found, least, kind)
    per_class = saved(classes.join(found, "id", "left").join(counts, "id", "left").select(
        "id", "embedding", F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("links"), F.col("n")).alias("links")))
    rows = good.join(per_class, "embedding").select("vec_id", "component_id", (F.col("links") - 1).alias("n_links"))
    alone = vectors.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.col("vec_id").alias("component_id"), F.lit(0).cast("long").alias("n_links"))
    return rows.unionByName(alone).select("vec_id", "n_links", "component_id",
                                          (F.col("vec_id") == F.col("component_id")).alias("kept"))


def _links_within(classes: DataFrame, found: DataFrame, least: float, kind: str) -> DataFrame:
    """Vectors close to each class, itself included, from comparing blocks of its component with each other."""
    parts = found.groupBy("component_id").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    rows = (found.join(parts, "component_id").join(classes, "id")
            .withColumn("home", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")))
    # A row meets every block of its component: as the one that counts, and as one that is counted.
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    counting = rows.select("*", every.alias("other")).select("component_id", F.col("home").alias("block"), "other", "id", "embedding", "n", "home")
    counted = (rows.where("blocks > 1").select("*", every.alias("block")).where("block <> home")
               .select("component_id", "block", F.col("home").alias("other"), "id", "embedding", "n", "home"))
    return (counting.unionByName(counted).groupBy("component_id", "block", "other")
            .applyInPandas(_count(least), f"id {kind}, links long").groupBy("id").agg(F.sum("links").alias("links")))
