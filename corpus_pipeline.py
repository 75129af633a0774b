"""The training corpus, stage by stage: each stage reads what the one before it kept.

Toxic documents go, then exact copies, near copies and repeated passages. What stays is packed into
token sequences. Every stage is written as Parquet and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import exact_dedup, ngram_join, packing, queries, substring_dedup, toxicity
from lotwise.llm.tables import saved
from lotwise.session import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more, learned from the labelled rows of the table ``documents``."""
    known = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scores = toxicity.toxicity_scores(docs, queries.training_labels(spark, tables_dir, "toxic"), known=known)
    return docs.join(saved(scores.where("score >= 0.5").select("doc_id")), "doc_id", "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that is equal apart from white space."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80 % common five-word shingles."""
    return ngram_join.keep_one_of_similar(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 13 or more words that an earlier document holds."""
    return substring_dedup.without_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the remaining texts and pack them into sequences."""
    return packing.pack_documents(docs, queries.word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("substring dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    root = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{i}")
        docs = spark.read.parquet(f"{root}/{i}")
    return docs
