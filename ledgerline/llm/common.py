"""Helpers that several text operators share: words, source keys and lineage cuts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.runtime import scratch_root

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def spaced_words(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space; no words for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"\s+"))


def letter_words(text: Column) -> Column:
    """Lower-cased (A-Z only) runs of ASCII letters, digits and non-ASCII characters."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def source_key(source: Column) -> list[Column]:
    """Two never-null columns that tell every source apart, null included, null last."""
    return [source.isNull().alias("no_source"), F.coalesce(source.cast("string"), F.lit("")).alias("source_key")]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint a frame into the shared folder, so a lost executor costs a reread only.

    The folder is the session's `spark.checkpoint.dir`; where that is unset, a local
    session gets a new temporary one.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(scratch_root(df.sparkSession, "checkpoint"))
    return df.checkpoint()


def broadcast_small(df: DataFrame, most_rows: int = 2_000_000) -> DataFrame:
    """Ask for a broadcast of a narrow written frame, if a count shows that it has few enough rows.

    A larger one is returned as it is, and Spark joins it by a shuffle.
    """
    return F.broadcast(df) if df.count() <= most_rows else df
