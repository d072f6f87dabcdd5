"""Audit how far the sources of a language differ in the words they use.

A term travels as a 64-bit digest: counts per language, source and digest are all that the large
shuffle holds. For the digests that enough documents hold, the smallest and the largest spelling
are looked up once. Where these differ, several terms share the digest, and such terms are
counted again by their spelling. Texts of terms come back only for the rows of the report.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ledgerline.llm.common import UPPER, broadcast_small, cut_lineage
from ledgerline.runtime import ship_package
from ledgerline.sources.tables import read_table

SOURCE = ["lang", "source"]
TERM = ["digest", "spelling"]

#: Shares are whole numbers out of this many.
SCALE = 1_000_000_000

#: Occurrences that every kept term is given on top of its own.
EXTRA = 5

#: Sources times terms that are compared in one piece.
CELLS = 2_000_000


def letter_terms(text: Column) -> Column:
    """Runs of ASCII letters and non-ASCII characters, A-Z lower-cased."""
    return F.array_remove(F.split(F.translate(text, UPPER, UPPER.lower()), r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"), "")


def digest_of(term: Column, bits: int) -> Column:
    return F.shiftright(F.xxhash64(term), 64 - bits)


def kept_counts(occurrences: DataFrame, min_docs: int) -> DataFrame:
    """Occurrences per source (n) and language (lang_n) of the terms that enough documents hold.

    `occurrences` has a row for each occurrence and, with `once` 1, for each document with the term.
    """
    counts = occurrences.groupBy(*SOURCE, *TERM).agg(F.sum(1 - F.col("once")).alias("n"), F.sum("once").alias("docs"))
    everywhere = W.partitionBy("lang", *TERM)
    return counts.withColumn("lang_n", F.sum("n").over(everywhere)).withColumn(
        "docs", F.sum("docs").over(everywhere)).where(F.col("docs") >= min_docs).select(*SOURCE, *TERM, "n", "lang_n")


def count_terms(docs: DataFrame, min_docs: int, bits: int) -> tuple[DataFrame, DataFrame]:
    """Counts of the kept terms, and the text of each digest that stands for one term only.

    A term whose digest is shared has its text in `spelling`; for all others that is empty.
    """
    terms = docs.select(*SOURCE, letter_terms(F.col("text")).alias("terms"))
    lists = terms.select(*SOURCE, F.posexplode(F.array("terms", F.array_distinct("terms"))).alias("once", "terms"))
    each = lists.select(*SOURCE, "once", F.explode("terms").alias("term")).select("*", digest_of(F.col("term"), bits).alias("digest"))
    counts = cut_lineage(kept_counts(each.withColumn("spelling", F.lit("")), min_docs))
    wanted = broadcast_small(cut_lineage(counts.select("digest").distinct()))
    # Written apart: planned together, the smallest and largest spelling would sort every word of the corpus.
    spellings = cut_lineage(each.where("once = 1").select("digest", "term").join(wanted, "digest", "left_semi").distinct())
    texts = spellings.groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last"))
    shared = texts.where("term < last").select("digest")
    if not shared.isEmpty():
        exact = kept_counts(each.join(shared, "digest", "left_semi").withColumn("spelling", F.col("term")), min_docs)
        counts = cut_lineage(counts.join(shared, "digest", "left_anti").unionByName(exact))
    return counts, texts.select("digest", "term")


def smoothed(n: Column, total: Column, terms: Column) -> Column:
    """Share of a term among all kept ones, in whole numbers; decimals keep it exact for any count."""
    part = F.lit(SCALE).cast("decimal(10,0)") * (n + EXTRA).cast("decimal(19,0)")
    whole = F.greatest(total + EXTRA * terms, F.lit(1)).cast("decimal(19,0)")
    return 1 + F.call_function("div", part, whole)


def source_sizes(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Per source: its occurrences of kept terms, those of its language, and the language's number of terms."""
    groups = docs.select(*SOURCE).distinct()
    own = counts.groupBy(*SOURCE).agg(F.sum("n").alias("total"))
    terms = counts.select("lang", *TERM, "lang_n").distinct().groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    none = F.lit(0).cast("long")
    return cut_lineage(groups.join(own, SOURCE, "left").join(terms, "lang", "left").select(
        *SOURCE, *[F.coalesce(c, none).alias(c) for c in ("total", "terms", "lang_total")]))


def pair_sums(cells: pd.DataFrame) -> pd.DataFrame:
    """Summed differences of each two sources over the terms of one piece.

    A source's row without a term holds its share of any term that it lacks.
    """
    base = cells[cells["lacking"]].sort_values("source")
    cells = cells[~cells["lacking"]]
    column = cells.groupby(TERM).ngroup().to_numpy()
    shares = np.repeat(base["share"].to_numpy()[:, None], column.max() + 1 if len(column) else 0, axis=1)
    shares[pd.Index(base["source"]).get_indexer(cells["source"]), column] = cells["share"]
    sources = base["source"].to_numpy(dtype=object)
    first, second = np.triu_indices(len(sources), 1)
    sums = [np.abs(shares[i + 1:] - shares[i]).sum(axis=1) for i in range(len(sources))]
    return pd.DataFrame({"lang": base["lang"].iloc[0], "source": sources[first], "item": sources[second], "value": np.concatenate(sums)})


def source_distances(shares: DataFrame, sizes: DataFrame) -> DataFrame:
    """For each two sources of a language, the summed difference of their shares, listed under both."""
    ship_package(sizes.sparkSession)
    pieces = sizes.withColumn("pieces", F.ceil(F.col("terms") * F.count("*").over(W.partitionBy("lang")) / CELLS) + 1)
    lacking = pieces.select(
        *SOURCE, F.lit(0).cast("long").alias("digest"), F.lit("").alias("spelling"), F.lit(True).alias("lacking"),
        smoothed(F.lit(0), F.col("total"), F.col("terms")).alias("share"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece"))
    present = shares.join(pieces.select(*SOURCE, "pieces"), SOURCE).select(
        *SOURCE, *TERM, F.lit(False).alias("lacking"), "share", F.pmod("digest", "pieces").alias("piece"))
    sums = lacking.unionByName(present).groupBy("lang", "piece").applyInPandas(pair_sums, "lang string, source string, item string, value long")
    pairs = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    return pairs.select("lang", "value", both.alias("pair")).select("lang", "pair.source", "pair.item", "value")


def audit_sources(docs: DataFrame, min_docs: int = 30, top: int = 50, digest_bits: int = 64) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) of two parts, ranked within each source.

    `pair`: how far each other source of the language is away. `term`: the `top` terms that the
    source uses more than its language does. `docs` needs text, lang and source; nulls count as
    empty, each row as a document. Ties go by item. A source without kept terms still has its
    pairs, one alone in its language has none, and an empty table gives no rows.
    """
    filled = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", *SOURCE)])
    counts, texts = count_terms(filled, min_docs, digest_bits)
    sizes = source_sizes(filled, counts)
    shares = cut_lineage(counts.join(sizes, SOURCE).select(
        *SOURCE, *TERM, smoothed(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        smoothed(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("usual")))
    strongest = W.partitionBy(*SOURCE).orderBy(F.desc("value"))
    leading = shares.where("share > usual").withColumn("value", F.col("share") - F.col("usual")).withColumn(
        "place", F.rank().over(strongest)).where(F.col("place") <= top)
    named = leading.join(texts, "digest").withColumn("item", F.when(F.col("spelling") == "", F.col("term")).otherwise(F.col("spelling")))
    ranked = F.row_number().over(strongest.orderBy(F.desc("value"), "item")).alias("rank")
    report = lambda rows, part: rows.select(*SOURCE, F.lit(part).alias("part"), "item", "value", ranked)
    return report(source_distances(shares, sizes), "pair").unionByName(report(named, "term").where(F.col("rank") <= top))


def run_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that mark each source."""
    return audit_sources(read_table(spark, tables_dir, "documents"))
