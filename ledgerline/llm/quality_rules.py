"""Rule-based quality filter whose cutoffs carry a guarantee on good documents.

Each rule compares one share of a document (symbols, capitals, repeated words, ...) with
a cutoff. All cutoffs of a stratum are one strictness times a fixed scale per rule, so they
tighten together and one number decides. Labelled documents pick it: a strictness is certified
for a stratum when an exact binomial test shows that, with the stated confidence, all rules
together reject at most the allowed share of good documents there. The certified one that
catches the most bad documents wins. A stratum with too few labels (86 good ones among four
strata) certifies nothing, and its rules then reject nobody.

Everything runs as Spark expressions; nothing leaves the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ledgerline.llm.common import broadcast_small, cut_lineage, spaced_words
from ledgerline.sources.tables import read_table

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks"]

#: Part, whole, and the share in thousandths that is suspicious in ordinary prose. The last must
#: not come from the labels that certify a cutoff, or the guarantee is lost.
RULES = {
    "symbols": ("n_symbols", "n_words", 100),
    "capitals": ("n_capitals", "word_chars", 300),
    "marks": ("n_marks", "n_words", 100),
    "repeated_words": ("n_repeat_words", "n_words", 500),
    "repeated_lines": ("n_dup_lines", "n_lines", 300),
}


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Pack each row as `row` and add the measures of its text. Null counts as no text.

    n_words and word_chars: white-space separated words and their characters; n_symbols:
    characters of #*$%&|<>; n_dup_lines: lines with a word that equal an earlier line;
    n_repeat_words: words inside any 3-word window that the text holds at least twice.
    """
    words = F.col("words")
    hashes = F.col("hashes")
    order = F.col("order")
    starts = F.col("starts")

    def twice(x: Column, i: Column) -> Column:
        same = lambda j: F.coalesce(F.get(order, j)["hash"] == x["hash"], F.lit(False))
        return same(i - 1) | same(i + 1)

    packed = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    counted = packed.select(
        "row",
        spaced_words(F.col("body")).alias("words"),
        F.filter(F.split("body", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count("body", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("body", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.regexp_count("body", F.lit("[!?]")).cast("long").alias("n_marks"),
    )
    windows = counted.select(
        "row", "n_symbols", "n_capitals", "n_marks",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("words") >= 3, F.transform(
            F.slice(words, 3, F.size("words")),
            lambda last, i: F.xxhash64(F.get(words, i), F.get(words, i + 1), last))).alias("hashes"),
    )
    # Most texts repeat no window; only the others pay for the sort.
    sorted_windows = windows.withColumn("order", F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes),
        F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))).drop("hashes")
    repeated = sorted_windows.withColumn("starts", F.sort_array(F.transform(
        F.filter(order, twice), lambda x: x["at"]))).drop("order")
    covered = F.aggregate(
        F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3)))),
        F.lit(0), lambda total, n: total + n)
    measures = repeated.select("row", F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
                               *[m for m in MEASURES if m != "n_repeat_words"])
    # Passing through a generator stops Spark from copying these long expressions into later filters.
    return measures.select("row", F.inline(F.array(F.struct(*MEASURES))))


def excess() -> Column:
    """The highest of a document's shares, each in thousandths of its rule's scale."""
    return F.greatest(*[F.coalesce(F.expr(f"least(1000, {part} * 1000 div greatest({whole}, 1)) * 1000 div {scale}"), F.lit(0))
                        for part, whole, scale in RULES.values()]).cast("int")


def most_failures(n: Column, share: float, doubt: float) -> Column:
    """Largest k for which k failures in n trials prove a failure rate below `share`.

    Exact: P(Binomial(n, share) <= k) <= doubt. -1 where even no failure proves it.
    The probabilities are summed in logarithms, so large n do not underflow.
    """
    odds = math.log(share / (1 - share))
    start = F.struct((n * math.log1p(-share)).alias("log_p"), F.lit(0.0).alias("below"), F.lit(-1).cast("long").alias("k"))

    def step(acc: Column, i: Column) -> Column:
        total = acc["below"] + F.exp(acc["log_p"])
        return F.struct((acc["log_p"] + F.log((n - i) / (i + 1)) + odds).alias("log_p"), total.alias("below"),
                        F.when(total <= doubt, i).otherwise(acc["k"]).alias("k"))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.floor(n * share).cast("long")), start, step, lambda acc: acc["k"])


def calibrate(measured: DataFrame, labels: DataFrame, stratum: str = "lang", key: str = "doc_id",
              good: str = "quality", max_false_rejection: float = 0.05, confidence: float = 0.95) -> DataFrame:
    """The certified cutoff for `excess` per stratum: (stratum, cutoff).

    `measured` comes from `measure`, its rows holding `key` and `stratum`. Cutoffs are tested
    from the most lenient down, which needs no correction. The doubt is split evenly over the
    strata whose good labels could certify a cutoff at all, so it holds for all of them together.
    Labels without a document, or without a verdict, are left out. Each labelled key counts once, whatever
    rows repeat it: with its worst text, and as good only if all its labels say so.
    """
    doubt = 1 - confidence
    marks = labels.where(F.col(key).isNotNull() & F.col(good).isNotNull()).select(
        F.col(key).alias("label_key"), (F.col(good) == 1).alias("good"))
    known = measured.select(F.col(f"row.{key}").alias("label_key"), F.coalesce(
        F.col(f"row.{stratum}").cast("string"), F.lit("")).alias("stratum"), excess().alias("level"))
    each = known.join(marks, "label_key").groupBy("label_key").agg(
        F.min("stratum").alias("stratum"), F.max("level").alias("level"), F.bool_and("good").alias("good"))
    levels = each.groupBy("stratum", "level").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    above = W.partitionBy("stratum").orderBy(F.desc("level")).rowsBetween(W.unboundedPreceding, -1)
    tests = levels.select(
        "stratum", "level", "good", F.coalesce(F.sum("good").over(above), F.lit(0)).alias("good_lost"),
        F.coalesce(F.sum("bad").over(above), F.lit(0)).alias("bad_caught"))
    strata = tests.groupBy("stratum").agg(F.sum("good").alias("n"), F.collect_list(
        F.struct("level", "good_lost", "bad_caught")).alias("cuts")).where(
            F.col("n") * math.log1p(-max_false_rejection) <= math.log(doubt))
    limits = strata.withColumn("strata", F.count("*").over(W.partitionBy(F.lit(1)))).withColumn(
        "limit", most_failures(F.col("n"), max_false_rejection, doubt / F.col("strata")))
    certified = F.filter("cuts", lambda c: (c["good_lost"] <= F.col("limit")) & (c["bad_caught"] > c["good_lost"]))
    best = F.array_max(F.transform(certified, lambda c: F.struct(
        (c["bad_caught"] - c["good_lost"]).alias("gain"), c["level"].alias("level"))))
    return limits.select("stratum", best["level"].alias("cutoff")).where("cutoff is not null")


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add base_failed (under 50 words, or over half of them repeated) and kept."""
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    over = F.coalesce(excess() > F.col("cutoff"), F.lit(False))
    return (measured.withColumn("stratum", F.coalesce(F.col(f"row.{stratum}").cast("string"), F.lit("")))
            .join(cutoffs, "stratum", "left").withColumn("base_failed", base)
            .withColumn("kept", ~F.col("base_failed") & ~over).drop("stratum", "cutoff"))


def keep_good(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents that pass, with their own columns. Empty tables give empty results.

    Labelled documents are measured first, for the cutoffs, and then each document once.
    """
    labelled = broadcast_small(cut_lineage(labels.select("doc_id").distinct()))
    cutoffs = cut_lineage(calibrate(measure(docs.join(labelled, "doc_id", "left_semi")), labels, **options))
    # Broadcast, so that texts are not shuffled by stratum, where one language may hold most of them.
    return judge(measure(docs), broadcast_small(cutoffs)).where("kept").select("row.*")


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    measured = cut_lineage(measure(docs).withColumn("row", F.struct("row.doc_id", "row.lang")))
    cutoffs = calibrate(measured, read_table(spark, tables_dir, "labels"))
    return judge(measured, cutoffs).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
