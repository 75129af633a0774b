"""Centroid clustering of integer vectors with column expressions only.

Vectors are scaled to integers, so distances, sums and centroids are exact and do not depend on the order in which
partitions are added up. Centroids are small literal arrays in the plan: each row finds its nearest one without a join,
and a pass over the vectors sends one partial row of sums per task and cluster through the shuffle.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.tables import saved

# Scaled components below this size keep every squared distance of up to 64 components inside a long.
LARGEST = 1 << 28


def _distance(vector: str, centroid: list[int]) -> Column:
    """Squared Euclidean distance of an integer array column to a literal centroid."""
    literal = F.expr("array(" + ", ".join(f"{c}L" for c in centroid) + ")")
    gaps = F.zip_with(vector, literal, lambda x, c: (x - c) * (x - c))
    return F.aggregate(gaps, F.lit(0).cast("bigint"), lambda total, gap: total + gap)


def _nearest(vector: str, centroids: list[list[int]]) -> Column:
    """``struct(distance, cluster)`` of the nearest centroid; the smaller number wins ties."""
    return F.array_min(F.array(*[F.struct(_distance(vector, c).alias("distance"), F.lit(i).alias("cluster"))
                                 for i, c in enumerate(centroids)]))


def _moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid replaced by the floor of its vectors' mean; one without vectors stays."""
    width = range(len(centroids[0]))
    sums = (vectors.select(_nearest("v", centroids)["cluster"].alias("cluster"), "v").groupBy("cluster")
            .agg(F.count("*").alias("n"), *[F.sum(F.get("v", F.lit(i))).alias(f"s{i}") for i in width]))
    # One row per cluster.
    means = {row.cluster: [row[f"s{i}"] // row.n for i in width] for row in sums.collect()}
    return [means.get(i, c) for i, c in enumerate(centroids)]


def centroid_clusters(vectors: DataFrame, clusters: int = 16, rounds: int = 3, width: int = 64, scale: int = 64,
                      seed: int = 1) -> DataFrame:
    """Assign every vector of ``width`` components to its nearest centroid after ``rounds`` updates.

    ``vectors`` holds ``vec_id`` and ``embedding``; other columns are ignored. A component ``x`` becomes the integer
    ``floor(scale * x)``. The starting centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``.

    One row per usable vector: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``. Distances are
    squared; inertias add them up over the cluster and over all vectors. The digest is of the final centroid's
    components, joined by commas. Left out are null vectors, those of another width, with null or non-finite
    components, or with a scaled component of ``LARGEST`` or more in size. Repeated rows all count. Vectors without an id are
    assigned, and start a cluster only where there are too few others. With fewer vectors than clusters, each
    starts one. An empty table gives an empty result.
    """
    usable = (F.size("embedding") == width) & F.forall("embedding", lambda x: F.coalesce(
        F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    kept = saved(vectors.where(usable).select("vec_id", whole.alias("v")))
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = [row.v for row in kept.orderBy(rank.asc_nulls_last(), "v").select("v").limit(clusters).collect()]
    if not centroids:
        return kept.selectExpr("vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia",
                               "'' AS centroid_sha256")
    for _ in range(rounds):
        centroids = _moved(kept, centroids)
    placed = saved(kept.select("vec_id", _nearest("v", centroids).alias("near")).select("vec_id", "near.cluster", "near.distance"))
    inertia = {row.cluster: row.inertia for row in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]

    def of_cluster(values: list) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.col("cluster"))

    return placed.select(
        "vec_id", "cluster", "distance",
        of_cluster([inertia.get(i, 0) for i in range(len(centroids))]).cast("bigint").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("bigint").alias("inertia"), of_cluster(digests).alias("centroid_sha256"))
