"""Intermediate tables that survive lost executors, and connected components over links."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.session import checkpoint_root


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    This cuts the lineage: what was computed is not lost with an executor, and
    both sides of a later join are plain scans whose skewed partitions Spark splits.
    The shuffle files behind the table are removed as soon as it is written.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: ``(id, component_id)``.

    ``links`` holds pairs ``(a, b)`` of ids; ids without links are not returned.
    Large-star and small-star steps alternate until the links no longer change,
    which takes logarithmically many steps. Every node then points at its
    component's smallest id. Hubs are reduced by partial aggregation.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .distinct())
    mark = _fingerprint(edges)
    while mark[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = saved(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
        large = saved(both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        low = saved(large.groupBy("u").agg(F.min("v").alias("m")))
        small = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = saved(small.unionByName(low.select("u", F.col("m").alias("v"))).distinct())
        before, mark = mark, _fingerprint(edges)
        if before == mark:
            break
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct())


def across(members: DataFrame, found: DataFrame, points: DataFrame | None = None, test: Column | None = None) -> DataFrame:
    """Pairs ``(a, b)`` of ids that share an index ``key`` but lie in different components of ``found``.

    With ``points`` ``(id, point)``, only pairs that pass ``test`` on their points ``p`` and ``q`` leave the join.
    """
    placed = saved(members.join(saved(found), "id", "left")
                   .select("key", "id", F.coalesce("component_id", "id").alias("part")))
    mixed = saved(placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high"))
                  .where("low < high").select("key"))
    rows = placed.join(mixed, "key")
    rows = saved(rows.withColumn("point", F.lit(0)) if points is None else rows.join(points, "id"))
    x = rows.select("key", F.col("id").alias("a"), F.col("part").alias("ap"), F.col("point").alias("p"))
    y = rows.select("key", F.col("id").alias("b"), F.col("part").alias("bp"), F.col("point").alias("q"))
    apart = (F.col("ap") != F.col("bp")) & (F.col("a") > F.col("b")) & (F.lit(True) if test is None else test)
    same = x.withColumnRenamed("key", "k")
    return same.join(y, (F.col("k") == F.col("key")) & apart).select("a", "b").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return row[0], row[1]
