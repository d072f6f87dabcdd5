"""Mix sources to target weights: how often each document enters the training mix.

Sources share a word budget by weight. No source is repeated more than `max_epochs`
times; what a capped source cannot take goes to the others by their weights, until no
source is above its cap. Each source then takes whole repetitions of all its documents,
and for the rest a seeded selection of whole documents that comes as near to the target
as the document sizes allow.

A document's part in the selection depends only on its seeded hash, its size and a cut and a few
single documents per source, so texts are never shuffled and a hot source costs no more than its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ledgerline.llm.common import broadcast_small, cut_lineage, source_key, spaced_words
from ledgerline.sources.tables import read_table

KEYS = ["no_source", "source_key"]

#: A document of more than this part of the words to select counts as long.
LONG_PART = 64


def sized(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 17) -> DataFrame:
    """Per row: key, source key, size in words and seeded hash. Null text has no words.

    Rows that repeat a key and source share one hash, so a cut takes or leaves them together.
    """
    return docs.select(F.col(key), *source_key(F.col(source)), F.size(spaced_words(F.col(text))).cast("long").alias("size"),
                       F.xxhash64(F.lit(seed), F.col(key), F.col(source)).alias("draw"))


def cycled_weights(totals: DataFrame, weights: list[float]) -> DataFrame:
    """Give the sources, in code point order with null last, the weights in turn."""
    place = F.row_number().over(W.orderBy(*KEYS)) - 1
    return totals.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights)))


def fill_targets(totals: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add `target`: the capped share of `share` times all words.

    `totals` holds source_size and weight per source. In order of cap over weight, a source
    is capped while the level that the budget still allows lies above its own ratio; the
    first level below gives every other source its share. If all are capped, the mix is
    smaller than asked.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = W.orderBy(F.col("cap") / F.col("weight"), *KEYS)
    before, onward = order.rowsBetween(W.unboundedPreceding, -1), order.rowsBetween(0, W.unboundedFollowing)
    everything = W.orderBy(F.lit(1)).rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    levels = totals.withColumn("cap", cap).select(
        "*", ((F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
              / F.sum("weight").over(onward)).alias("level"))
    free = F.when(F.col("cap") > F.col("level") * F.col("weight"), F.struct(F.col("cap") / F.col("weight"), -F.col("level")))
    # Of equal ratios the first in order has the highest level, which leaves out no free source.
    return levels.withColumn("open", -F.min(free).over(everything)["col2"]).withColumn(
        "target", F.coalesce(F.least("cap", F.col("open") * F.col("weight")), F.col("cap"))).drop("cap", "level", "open")


def long_picks(longs: Column, short_words: Column, rest: Column) -> Column:
    """(left, below, draws): the long documents to take, and the words they leave to the short ones.

    From the longest down, a document is taken at the rate that the remaining words need, and
    always where the smaller documents together could not fill the gap without it.
    """
    start = F.struct(rest.cast("double").alias("left"), F.aggregate(longs, short_words.cast("long"), lambda n, x: n + x["size"]).alias("below"),
                     F.array().cast("array<bigint>").alias("draws"))

    def step(acc: Column, x: Column) -> Column:
        smaller = acc["below"] - x["size"]
        wanted = (x["draw"] / F.lit(2.0**64) + 0.5) * acc["below"] < acc["left"]
        take = (x["size"] <= acc["left"]) & (wanted | (acc["left"] > smaller))
        return F.struct(F.when(take, acc["left"] - x["size"]).otherwise(acc["left"]).alias("left"), smaller.alias("below"),
                        F.when(take, F.array_append(acc["draws"], x["draw"])).otherwise(acc["draws"]).alias("draws"))

    return F.aggregate(longs, start, step)


def selection_cuts(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole repetitions, single picks, and the cut of the seeded draw for short documents.

    Long documents are settled first, since only short ones can close the gaps they leave. Short
    documents up to the cut, taken in draw order, stay within the words that remain; the last
    pick is the document that best closes the gap. The cut is found in two steps, first by
    ranges of the draw and then inside one range, so no source is ever sorted in one task.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    goals = targets.withColumn("whole", whole.cast("long")).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size")).withColumn("short", F.col("rest") / LONG_PART)
    sized_rows = rows.where("size > 0").join(goals.select(*KEYS, "source_size", "rest", "short"), KEYS)
    # A small part of a large source needs few of its long documents; these are some 10,000 at most.
    rate = 10_000 / LONG_PART * F.col("rest") / F.col("source_size")
    longs = sized_rows.where((F.col("size") > F.col("short")) & (F.col("size") <= F.col("rest")) & (
        F.col("draw") / F.lit(2.0**64) + 0.5 <= rate)).groupBy(*KEYS, "draw").agg(F.sum("size").alias("size")).groupBy(*KEYS).agg(
            F.sort_array(F.collect_list(F.struct("size", "draw")), asc=False).alias("longs"))
    ranged = sized_rows.where("size <= short").select(*KEYS, "size", "draw", F.shiftright("draw", 50).alias("range"))
    ranges = cut_lineage(ranged.groupBy(*KEYS, "range").agg(F.sum("size").alias("words")))
    shorts = ranges.groupBy(*KEYS).agg(F.sum("words").alias("short_words"))
    picked = long_picks(F.coalesce("longs", F.array().cast("array<struct<size:bigint,draw:bigint>>")),
                        F.coalesce("short_words", F.lit(0)), F.col("rest"))
    goals = cut_lineage(goals.join(longs, KEYS, "left").join(shorts, KEYS, "left").withColumn("picked", picked).select(
        *KEYS, "source_size", "target", "whole", "short", F.col("picked.left").alias("rest"), F.col("picked.draws").alias("picks"),
        (F.coalesce("short_words", F.lit(0)) <= F.col("picked.left")).alias("all_short"), F.coalesce("short_words", F.lit(0)).alias("short_words")))
    running = W.partitionBy(*KEYS).orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    edge = ranges.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0))).join(goals, KEYS).where(
        "before <= rest and before + words > rest").select(*KEYS, "range", "before", "rest")
    inside = W.partitionBy(*KEYS).orderBy("draw").rangeBetween(W.unboundedPreceding, 0)
    cuts = ranged.join(edge, [*KEYS, "range"]).withColumn("upto", F.col("before") + F.sum("size").over(inside)).groupBy(
        *KEYS).agg(F.max(F.when(F.col("upto") <= F.col("rest"), F.struct("draw", "upto"))).alias("cut"),
                   F.min("range").alias("range"), F.min("before").alias("before"))
    goals = goals.join(cuts, KEYS, "left").select(
        *KEYS, "source_size", "target", "whole", "short", "picks",
        # Without a document inside the range the cut lies just below it.
        # The lowest range starts at the smallest number, which has none below it.
        F.when(F.col("all_short"), F.lit(2**63 - 1)).otherwise(F.coalesce(
            "cut.draw", F.try_subtract(F.shiftleft("range", 50), F.lit(1)), F.shiftleft("range", 50))).alias("cut"),
        (F.col("rest") - F.when(F.col("all_short"), F.col("short_words")).otherwise(F.coalesce("cut.upto", "before"))).alias("gap"))
    miss = F.abs(F.col("size") - F.col("gap"))
    fillers = rows.join(goals.select(*KEYS, "short", "picks", "cut", "gap"), KEYS).where(
        (F.col("size") > 0) & (F.col("size") < 2 * F.col("gap")) & ~selected()).groupBy(
            *KEYS).agg(F.min(F.struct(miss, "draw"))["draw"].alias("filler"))
    picks = F.when(F.col("filler").isNull(), F.col("picks")).otherwise(F.array_append("picks", F.col("filler")))
    return goals.join(fillers, KEYS, "left").select(*KEYS, "source_size", "target", "whole", "short", "cut", picks.alias("picks"))


def selected() -> Column:
    """Whether a source's cut or picks take a document once more."""
    return ((F.col("draw") <= F.col("cut")) & (F.col("size") <= F.col("short"))) | F.array_contains("picks", F.col("draw"))


def copies() -> Column:
    """Times a document enters the mix, from its draw, its size and its source's cut and picks."""
    return F.col("whole") + F.when(F.coalesce(selected(), F.lit(False)) & (F.col("size") > 0), 1).otherwise(0)


def plan_mix(rows: DataFrame, weights: list[float], share: float, max_epochs: float) -> DataFrame:
    """The cuts of `selection_cuts`, for sources weighted in turn.

    It holds a row per source and is broadcast while these are few, so that no text moves to its source.
    """
    totals = rows.groupBy(*KEYS).agg(F.sum("size").alias("source_size"))
    targets = cut_lineage(fill_targets(cycled_weights(totals, weights), share, max_epochs))
    return broadcast_small(cut_lineage(selection_cuts(rows, targets)), most_rows=10_000)


def mix_documents(docs: DataFrame, weights: list[float], share: float = 1.5, max_epochs: float = 2, seed: int = 17) -> DataFrame:
    """The mix itself: each document as often as it is taken, with its own columns.

    Documents without words follow their source's whole repetitions. An empty table gives
    an empty mix.
    """
    plan = plan_mix(cut_lineage(sized(docs, seed=seed)), weights, share, max_epochs)
    rows = docs.select(F.struct("*").alias("row"), *source_key(F.col("source")), F.size(spaced_words(F.col("text"))).alias("size"),
                       F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("source")).alias("draw"))
    taken = rows.join(plan, KEYS).withColumn("copies", copies()).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def run_source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to one and a half times their words, at most two epochs each."""
    rows = cut_lineage(sized(read_table(spark, tables_dir, "documents")))
    plan = plan_mix(rows, weights=[3, 1, 2], share=1.5, max_epochs=2)
    return rows.join(plan, KEYS).select("doc_id", "size", "source_size", "target", (copies() * F.col("size")).alias("taken"))
