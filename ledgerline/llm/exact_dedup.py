"""Find documents whose texts are equal apart from white space, and choose the one that stays.

Documents are grouped by a 128-bit hash of their text, so only hashes and ids are shuffled for
most of them. Where a hash occurs more than once, the texts behind it are compared byte by byte;
should two differ, each text becomes a group of its own. All of it runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import broadcast_small, cut_lineage
from ledgerline.sources.tables import read_table

#: Groups with more than this part of all rows are joined by broadcast; there are fewer of them than this.
POPULAR_PART = 1_000

GROUP = ["hash", "apart"]


def bare_text(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\x0c\r", "")


def content_hash(text: Column, hash_bytes: int = 16) -> Column:
    """The first bytes of the text's MD5 digest, all 16 unless told otherwise."""
    return F.substring(F.unhex(F.md5(text)), 1, hash_bytes)


def colliding_hashes(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """Hashes that different texts share. `texts` holds hash and bare text, `rows` every row's hash."""
    repeated = cut_lineage(rows.groupBy("hash").count().where("count > 1").select("hash"))
    # Equal texts of one partition become one row before anything is shuffled.
    versions = texts.join(broadcast_small(repeated), "hash", "left_semi").distinct()
    return cut_lineage(versions.groupBy("hash").count().where("count > 1").select("hash"))


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", carry: list[Column] | None = None, hash_bytes: int = 16) -> DataFrame:
    """One row per document: key, the columns in `carry`, keep_id, group_size and kept.

    Of equal texts the longest original stays, then the one with the smallest key; a null key
    comes first. Null, empty and blank texts are equal. Exactly one row of a group is kept, also
    where rows repeat a key. An empty table gives an empty result.
    """
    bare = bare_text(F.col(text))
    read = docs.select(
        F.col(key).alias("own_key"), F.struct(F.lit(0).alias("none"), *(carry or [])).alias("carried"), bare.alias("bare"),
        F.char_length(F.coalesce(F.col(text), F.lit(""))).alias("length"), content_hash(bare, hash_bytes).alias("hash"))
    numbered = read.withColumn("row", F.monotonically_increasing_id())
    rows = cut_lineage(numbered.withColumn("apart", F.lit("")).drop("bare"))
    clashes = colliding_hashes(read.select("hash", "bare"), rows)
    if not clashes.isEmpty():
        own = numbered.join(clashes, "hash", "left_semi").withColumn("apart", F.col("bare")).drop("bare")
        rows = cut_lineage(rows.join(clashes, "hash", "left_anti").unionByName(own))
    best = cut_lineage(rows.groupBy(*GROUP).agg(
        F.count("*").alias("group_size"), F.min(F.struct((-F.col("length")).alias("shorter"), "own_key", "row")).alias("best")).select(
            *GROUP, "group_size", F.col("best.own_key").alias("keep_id"), F.col("best.row").alias("keep_row")))
    # A group may hold a third of all rows: its rows stay where they are.
    popular = F.broadcast(best.where(F.col("group_size") * POPULAR_PART > rows.count()))
    marked = rows.join(popular, GROUP).unionByName(rows.join(popular, GROUP, "left_anti").join(best, GROUP))
    return marked.select(F.col("own_key").alias(key), "carried.*", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept")).drop("none")


def run_exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have the same text, and which one of them stays."""
    digest = F.sha2(bare_text(F.col("text")), 256).alias("text_sha256")
    return mark_copies(read_table(spark, tables_dir, "documents"), carry=[digest]).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
