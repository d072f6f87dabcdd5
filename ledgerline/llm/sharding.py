"""Cut a corpus into shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash within their source, and each gets its fractional rank
there: the first of four stands at 1/8, the last at 7/8. In the order of these fractions
every stretch of the corpus holds the sources in proportion, so equal cuts of it do too.

Ranks come from counts of small hash ranges plus a rank inside one range. No source, however
large, is sorted in one task, and the counting passes read no text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ledgerline.llm.common import source_key
from ledgerline.sources.tables import read_table

#: Rows that one range of a source, and one stretch of the final order, hold on average.
ROWS_PER_RANGE = 5_000


def fractional_ranks(docs: DataFrame, ranges: int, key: str, source: str, seed: int) -> DataFrame:
    """Pack each row as `row` and add its source, its seeded draw and `fraction`."""
    rows = docs.select(F.struct("*").alias("row"), *source_key(F.col(source)), F.col(key).alias("key"),
                       F.xxhash64(F.lit(seed), F.col(key)).alias("draw")).withColumn("range", F.pmod("draw", F.lit(ranges)))
    in_source = W.partitionBy("no_source", "source_key")
    keys = ["no_source", "source_key", "range"]
    counts = rows.groupBy(*keys).count().select(
        *keys, F.sum("count").over(in_source).alias("in_source"),
        (F.sum("count").over(in_source.orderBy("range")) - F.col("count")).alias("before"))
    inside = F.row_number().over(W.partitionBy(*keys).orderBy("draw", "key"))
    return rows.withColumn("inside", inside).join(counts, keys).select(
        "row", "no_source", "source_key", "draw", "key",
        ((F.col("before") + F.col("inside") - 0.5) / F.col("in_source")).alias("fraction"))


def interleave(docs: DataFrame, n_shards: int, key: str = "doc_id", source: str = "source", seed: int = 23) -> DataFrame:
    """Each row as `row`, with its shard from 0 and its gapless slot in the shard.

    Row counts of shards differ by one at most; with fewer rows than shards some stay
    empty. Null sources form a source of their own. Rows that repeat a key may trade
    places with each other between runs; all else is fixed by the seed.
    """
    total = docs.count()
    ranges = max(64, total // ROWS_PER_RANGE)
    ranked = fractional_ranks(docs, ranges, key, source, seed).withColumn("stretch", F.floor(F.col("fraction") * ranges))
    lengths = ranked.groupBy("stretch").count().select(
        "stretch", (F.sum("count").over(W.orderBy("stretch")) - F.col("count")).alias("start"))
    place = F.row_number().over(W.partitionBy("stretch").orderBy("fraction", "no_source", "source_key", "draw", "key"))
    placed = ranked.withColumn("place", place).join(lengths, "stretch").withColumn("at", F.col("start") + F.col("place") - 1)
    return placed.withColumn("shard", F.expr(f"cast(at * {n_shards} div {max(total, 1)} as int)")).select(
        "row", "shard", (F.col("at") - F.expr(f"(cast(shard as bigint) * {total} + {n_shards - 1}) div {n_shards}")).alias("slot"))


def shard_documents(docs: DataFrame, n_shards: int, **options) -> DataFrame:
    """The documents with `shard` and `slot`, which replace columns of these names."""
    own = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
    return interleave(docs, n_shards, **options).select(*own, "shard", "slot")


def run_sharding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards with equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text).cast("long") + 16).alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    return interleave(docs, 40).select("row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"),
                                       "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
