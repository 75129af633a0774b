"""Reports of the text operators over landed tables: each function takes ``(spark, tables_dir)``.

Tables are Parquet files or folders named ``documents``, ``labels``, ``embeddings`` and ``pages``. Tokenizer files are
read from the folder ``tokenizers``, which defaults to the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm import (byte_bpe, centroids, exact_dedup, forest_rules, lattice_dedup, merge_bpe, ngram_join, packing,
                         substring_dedup, toxicity, wrappers)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out() -> Column:
    """Whether a document's label is kept for testing: one in five, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    """``(doc_id, label)`` of the labelled documents to learn from."""
    return _table(spark, tables_dir, "labels").where(~held_out()).select("doc_id", F.col(column).alias("label"))


def _judged(scores: DataFrame, cut: float) -> DataFrame:
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= cut).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from rules over statistics of its whole text."""
    return _judged(forest_rules.quality_scores(_table(spark, tables_dir, "documents"),
                                               training_labels(spark, tables_dir, "quality")), 0.3)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, from its terms and their pairs."""
    return _judged(toxicity.toxicity_scores(_table(spark, tables_dir, "documents"),
                                            training_labels(spark, tables_dir, "toxic")), 0.5)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return ngram_join.similar_groups(_table(spark, tables_dir, "documents"), width=3, percent=90)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents equal apart from white space, with the one that stays."""
    return exact_dedup.exact_groups(_table(spark, tables_dir, "documents"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more, with each vector's number of links."""
    return lattice_dedup.similar_vectors(_table(spark, tables_dir, "embeddings"), least=0.9)


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every document encoded to byte-level BPE ids and decoded again."""
    ranks = byte_bpe.read_ranks(f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    return byte_bpe.round_trip_digests(_table(spark, tables_dir, "documents"), ranks)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token pieces packed into sequences of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), word_tokenizer(tokenizers))


def word_tokenizer(tokenizers: str | None = None) -> str:
    """The JSON text of the word-level BPE model."""
    with open(f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as file:
        return file.read()


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, read through its host's wrapper."""
    return wrappers.main_text(_table(spark, tables_dir, "pages"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeat 13-word passages of earlier documents, and a digest of the rest."""
    cut = substring_dedup.remove_repeats(_table(spark, tables_dir, "documents"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding after three rounds with 16 centroids."""
    return centroids.centroid_clusters(_table(spark, tables_dir, "embeddings"))


def merge_bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every document encoded with a tokenizer file and decoded again."""
    with open(f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8") as file:
        tokenizer = file.read()
    return merge_bpe.round_trip(_table(spark, tables_dir, "documents"), tokenizer)
