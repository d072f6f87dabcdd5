"""Delete passages that a corpus already holds elsewhere.

A passage is a run of whole sentences with at least `min_words` words; the end of a line also ends
a sentence. From each sentence on, and back from each, the shortest such run gets a hash. Every
longer repeated passage is made up of these runs, so comparing them finds all of it and nothing
shorter. Of equal runs the first stays.

A deleted sentence always has an equal one at an earlier place, and the earliest stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ledgerline.llm.common import broadcast_small, cut_lineage
from ledgerline.runtime import ship_package
from ledgerline.sources.tables import read_table

#: Hashed runs that leave a Python worker together.
RUNS_AT_ONCE = 50_000

#: What stands between two sentences.
BREAK = re.compile(r"(?<=[.!?])[ \t]+\n?|\n")


def reach(words: list[int], least: int) -> list[int]:
    """For each sentence, the end of the fewest sentences from it that hold `least` words; 0 if none do."""
    ends, end, total = [], 0, 0
    for start, own in enumerate(words):
        while end < len(words) and total < least:
            total += words[end]
            end += 1
        ends.append(end if total >= least else 0)
        total -= own
    return ends


def hashed_runs(text: str, min_words: int) -> list[tuple[int, int, int, bool]]:
    """(hash, start, end, again) of each shortest run of `min_words`, in characters with the break after it.

    `again` tells that an equal run ends before this one starts in the same text.
    """
    from xxhash import xxh3_64_digest, xxh3_64_intdigest

    starts, sentences = [0], []
    for found in BREAK.finditer(text):
        sentences.append(text[starts[-1]:found.start()].encode("utf-8", "surrogatepass"))
        starts.append(found.end())
    sentences.append(text[starts[-1]:].encode("utf-8", "surrogatepass"))
    starts.append(len(text))
    words = [len(sentence.split()) for sentence in sentences]
    if sum(words) < min_words:
        return []
    digests, n = b"".join(map(xxh3_64_digest, sentences)), len(sentences)
    runs = {(start, end) for start, end in enumerate(reach(words, min_words)) if end}
    runs |= {(n - end, n - start) for start, end in enumerate(reach(words[::-1], min_words)) if end}
    found, ends = [], {}
    for start, end in sorted(runs):
        run = xxh3_64_intdigest(digests[8 * start:8 * end]) - 2**63
        found.append((run, starts[start], starts[end], start >= ends.setdefault(run, end)))
    return found


def repeated_runs(docs: DataFrame, min_words: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, runs): the separate spans (start, end) of characters to delete, in order.

    Places are ordered by key, then position. Rows that repeat a key count as one document, and a
    null key comes first. Null and empty texts have no runs.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("body"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            owners, found = [], []
            for i, body in enumerate(batch["body"], 1):
                own = hashed_runs(body, min_words)
                owners += [i - 1] * len(own)
                found += own
                if found and (len(found) >= RUNS_AT_ONCE or i == len(batch)):
                    out = pd.DataFrame(found, columns=["hash", "start", "end", "again"])
                    out.insert(0, "doc", batch["doc"].array.take(owners))
                    yield out
                    owners, found = [], []

    runs = cut_lineage(rows.mapInPandas(
        scan, f"doc {rows.schema['doc'].dataType.simpleString()}, hash bigint, start int, end int, again boolean"))
    once = runs.where("not again")
    # Written before the join, so that a passage in very many documents can be split over tasks there.
    shared = cut_lineage(once.groupBy("hash").agg(
        F.min("doc").alias("low"), F.max("doc").alias("high"), F.max(F.col("doc").isNull()).alias("keyless")).where(
            "low < high or keyless and low is not null").select("hash", F.when(~F.col("keyless"), F.col("low")).alias("first")))
    spans = ["doc", "start", "end"]
    later = once.join(shared, "hash").where(~F.col("doc").eqNullSafe(F.col("first"))).select(spans).unionAll(
        runs.where("again").select(spans))
    # Runs that touch or overlap become one span.
    order = W.partitionBy("doc").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(W.unboundedPreceding, -1))
    joined = later.select(*spans, F.coalesce(F.col("start") > reached, F.lit(True)).cast("int").alias("new")).withColumn(
        "span", F.sum("new").over(order.rowsBetween(W.unboundedPreceding, 0)))
    return joined.groupBy("doc", "span").agg(F.min("start").alias("start"), F.max("end").alias("end")).groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs")).withColumnRenamed("doc", key)


def dedup_lines(docs: DataFrame, min_words: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack each row as `row` and add its text without repeated passages, and how many lines lost text.

    A document whose lines all repeat keeps an empty text; so does a null text.
    """
    # Few documents hold repeats, so the texts stay where they are unless the spans are too many to broadcast.
    runs = broadcast_small(cut_lineage(repeated_runs(docs, min_words, key, text).select(F.col(key).alias("run_key"), "runs")), most_rows=1_000_000)
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("body"), F.col(key).alias("own_key"))
    body, spans = F.col("body"), F.col("runs")
    line = lambda at: F.regexp_count(F.substring(body, F.lit(1), at), F.lit("\n"))
    start = F.struct(F.lit(0).alias("at"), F.lit(-1).alias("line"), F.lit(0).alias("lines"), F.array().cast("array<string>").alias("kept"))
    cut = F.aggregate(spans, start, lambda acc, run: F.struct(
        run["end"].alias("at"), line(run["end"] - 1).alias("line"),
        (acc["lines"] + line(run["end"] - 1) - F.greatest(line(run["start"]) - 1, acc["line"])).alias("lines"),
        F.array_append(acc["kept"], F.substring(body, acc["at"] + 1, run["start"] - acc["at"])).alias("kept")))
    parts = rows.join(runs, F.col("own_key").eqNullSafe(F.col("run_key")), "left").select(
        "row", "body", F.when(spans.isNotNull(), cut).alias("cut"))
    left = F.concat(F.array_join("cut.kept", ""), F.substring(body, F.col("cut.at") + 1, F.char_length(body)))
    # The break before a deleted end goes with it.
    ended = (F.col("cut.at") == F.char_length(body)) & left.endswith("\n")
    return parts.select("row", F.coalesce(F.when(ended, F.substring(left, F.lit(1), F.char_length(left) - 1)).otherwise(left), body).alias("clean_text"),
                        F.coalesce("cut.lines", F.lit(0)).cast("long").alias("n_deleted"))


def run_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 words and more that stand earlier in the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("row.doc_id", "n_deleted", F.col("clean_text").alias("text"))
