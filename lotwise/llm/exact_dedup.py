"""Exact deduplication as a stream with durable keyed state.

Each text's digest, id and locator are landed as a narrow log. A streaming
aggregation keyed by digest folds the log into RocksDB state that never
expires: per digest the best row so far, where its text lies, and how many rows
share it. A stopped run resumes from its checkpoint. Texts with equal digests are
then compared byte by byte.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.tables import saved
from lotwise.session import checkpoint_root, use_rocksdb_state

WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_space(text: Column) -> Column:
    """The text without ASCII white space; null is empty."""
    text = F.coalesce(text, F.lit(""))
    for c in WHITE_SPACE:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def exact_groups(docs: DataFrame, log_files_per_batch: int = 1000) -> DataFrame:
    """Group documents whose texts are equal apart from white space.

    One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``. The longest
    original text of a group stays, then the smallest id. Null texts count as
    empty and equal each other. Repeated rows count as members; all copies of the kept id
    are marked kept. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    body = without_space(F.col("text"))
    texts = docs.select("doc_id", body.alias("body"), F.sha2(body, 256).alias("digest"),
                        F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"),
                        F.input_file_name().alias("locator"))
    log = saved(texts.drop("body"))
    groups = _fold(log, log_files_per_batch)
    clash = (texts.groupBy("digest", "body").agg(F.lit(1).alias("one")).groupBy("digest").count()
             .where("count > 1").limit(1).count())
    if clash:
        raise ValueError("different texts share a SHA-256 digest")
    return (log.join(groups, "digest")
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def _fold(log: DataFrame, files_per_batch: int) -> DataFrame:
    """Run the log through the keyed state and return the newest state per digest."""
    spark = log.sparkSession
    use_rocksdb_state(spark)
    # Every partition keeps a store of its own: without this each takes 4 MB of disk before its first row.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    root = f"{checkpoint_root(spark)}/exact-dedup/{uuid.uuid4().hex}"
    folder = log.inputFiles()[0].rpartition("/")[0]
    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("rank"), "locator")).alias("best")
    state = (spark.readStream.schema(log.schema).option("maxFilesPerTrigger", files_per_batch)
             .option("maxFileAge", "36500d").parquet(folder)
             .groupBy("digest").agg(best, F.count("*").alias("group_size")))

    def land(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{root}/state/batch={batch_id}")

    query = (state.writeStream.outputMode("update").foreachBatch(land)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    shape = "digest string, best struct<n_chars int, rank bigint, locator string>, group_size bigint, batch int"
    newest = (spark.read.schema(shape).parquet(f"{root}/state").groupBy("digest")
              .agg(F.max(F.struct("group_size", "best")).alias("s")))
    return newest.select("digest", (-F.col("s.best.rank")).alias("keep_id"), F.col("s.group_size").alias("group_size"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents without those that :func:`exact_groups` does not keep, all columns unchanged."""
    dropped = exact_groups(docs).where("NOT kept").select("doc_id")
    return docs.join(saved(dropped), "doc_id", "left_anti").select(docs.columns)
