"""Gate reader feeds: JSON-lines files, one camera event object per line.

Files live under ``feeds/<local date>/gate-<id>.jsonl``.  A line is
identified by its file and its 1-based line number, so the reader keeps both;
``feed_lines`` tables hold exactly those three columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lotwise.sources.topics import MAX_FILE_AGE

FEED_LINE_SCHEMA = StructType([
    StructField("source_file", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])


def read_feed_files(spark: SparkSession, folder: str, *, stream: bool = False,
                    max_files_per_trigger: int | None = None, glob: str = "*.jsonl") -> DataFrame:
    """Read ``*.jsonl`` files below ``folder`` as (source_file, line_no, line).

    Each file is read whole (``wholetext``) so line numbers are exact and do
    not depend on how Spark splits a file; gate files are small daily logs.
    Lines are split on ``\\n`` only, so a trailing carriage return stays in the
    line for the decoder to strip.  Works as a batch read or as a stream that
    picks up new files as they land.
    """
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("text").option("wholetext", "true")
              .option("recursiveFileLookup", "true").option("pathGlobFilter", glob))
    if stream:
        reader = reader.option("maxFileAge", MAX_FILE_AGE)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(folder).select(F.col("value").alias("content"),
                                       F.col("_metadata.file_path").alias("path"))
    return feed_lines_from_text(files, folder)


def feed_lines_from_text(files: DataFrame, folder: str) -> DataFrame:
    """Split whole-file text into numbered lines; the path is made relative to ``folder``."""
    prefix = folder.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("path"), r"^(file:)?" + _regex_escape(prefix.lstrip("file:")), "")
    # A final newline ends the last line rather than starting an empty one.
    body = F.regexp_replace(F.col("content"), r"\n$", "")
    lines = F.posexplode(F.split(body, "\n"))
    return (files.select(rel.alias("source_file"), lines)
            .select("source_file", (F.col("pos") + 1).cast("long").alias("line_no"),
                    F.col("col").alias("line")))


def _regex_escape(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?()[]{}|\\" else c for c in text)
