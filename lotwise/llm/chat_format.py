"""Rebuild conversations from their event logs and render them as training text.

A log holds one row per event. ``message`` begins a message, ``delta`` appends a
streamed piece to it, ``edit`` replaces its text so far, and ``regenerate`` empties it so
that later pieces start anew. All steps share one shuffle by conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The template: a turn is OPEN, role, BREAK, text, CLOSE. All marks begin with "<|".
OPEN, BREAK, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    r"""Give each ``<``, backslashes, ``|`` one more backslash, so that no text holds a mark."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """Fold events ``(conv_id, turn, seq, kind, role, text)`` into messages ``(conv_id, place, role, text)``.

    Events apply by turn, then ``seq``. Each ``message`` event begins a message of its own, so
    rows that repeat a turn all stay. Ties in ``seq`` apply messages first, then by role and
    text. A message's role is the last one named. Null kinds are ``message``; null roles and texts are empty; a null turn comes first.
    """
    events = events.select("conv_id", "turn", "seq", F.coalesce("kind", F.lit("message")).alias("kind"),
                           F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    log = Window.partitionBy("conv_id").orderBy("turn", "seq", F.desc("kind"), "role", "text")
    events = events.select(
        "*", F.row_number().over(log).alias("at"),
        F.count(F.when(F.col("kind") == "message", 1)).over(log.rowsBetween(Window.unboundedPreceding, 0)).alias("place"),
        F.count(F.when(F.col("kind") != "delta", 1)).over(log.rowsBetween(Window.unboundedPreceding, 0)).alias("version"))
    pieces = F.sort_array(F.collect_list(F.struct("at", F.when(F.col("kind") == "regenerate", F.lit(""))
                                                  .otherwise(F.col("text")).alias("text"))))
    named = F.when(F.col("role") != "", F.col("at"))
    versions = events.groupBy("conv_id", "place", "version").agg(F.max_by("role", named).alias("role"),
                                                                 pieces.alias("pieces"))
    last = versions.groupBy("conv_id", "place").agg(
        F.max_by("role", F.when(F.col("role").isNotNull(), F.col("version"))).alias("role"),
        F.max_by("pieces", "version").alias("pieces"))
    return last.select("conv_id", "place", F.coalesce("role", F.lit("")).alias("role"),
                       F.array_join(F.col("pieces.text"), "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One formatted text per conversation, ``(conv_id, formatted)``, from messages in order of ``place``."""
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("t"))
    shown = F.transform("t", lambda m: F.concat(F.lit(OPEN), escape(m.role), F.lit(BREAK), escape(m.text), F.lit(CLOSE)))
    return turns.select("conv_id", F.array_join(shown, "").alias("formatted"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Parse formatted texts into ``(conv_id, formatted, turns)``; each turn has role, text and ``learn``.

    ``learn`` is the loss mask: only assistant texts are learned.
    """
    pieces = F.filter(F.split("formatted", rf"\Q{CLOSE}\E"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        role = unescape(F.substring_index(F.substring(piece, len(OPEN) + 1, 2**31 - 1), BREAK, 1))
        return F.struct(role.alias("role"), unescape(F.substring_index(piece, BREAK, -1)).alias("text"),
                        (role == "assistant").alias("learn"))

    return formatted.select("conv_id", "formatted", F.transform(pieces, turn).alias("turns"))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what formatted conversations hold, parsed from the rendered text."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("turns", lambda t: t.learn), lambda t: t.text), "")
    return read_back(formatted).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
