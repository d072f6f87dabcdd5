"""Find and remove documents that hold passages of a benchmark.

Benchmark items are cut into windows of consecutive words. A window of 13 words holds seven
runs of 7 words, and wherever it occurs in a document one of them starts at a multiple of
seven. So the runs of all windows are broadcast as a hash set, only every seventh position
of a document is looked up there, and no occurrence is missed. A hit counts once the words
around it are equal to the window's. Texts are never shuffled: what leaves the scan is one
row per document plus one per hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import cut_lineage, letter_words
from ledgerline.sources.tables import read_table

#: Windows sent to the executors at once, about 2 KB each with their runs. Larger benchmarks take more passes.
WINDOWS_PER_PASS = 50_000


def run_length(width: int) -> tuple[int, int]:
    """Words of a looked-up run, and the stride at which every window holds exactly one."""
    words = (width + 1) // 2
    return words, width - words + 1


def benchmark_windows(benchmark: DataFrame, window: int, key: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows with their width and the items that hold them.

    An item with fewer words is one window; an item without words has none.
    """
    items = benchmark.select(F.col(key).cast("string").alias("item"), letter_words(F.col(text)).alias("words")).where(
        F.size("words") > 0).withColumn("width", F.least(F.lit(window), F.size("words")))
    spread = items.select("item", "width", F.explode(F.expr(
        "transform(sequence(1, size(words) - width + 1), at -> slice(words, at, width))")).alias("window"))
    return spread.groupBy("window", "width").agg(F.collect_set("item").alias("items"))


def covered(hits: Column) -> Column:
    """Words inside any of the (start, width) hits, each counted once."""
    def step(acc: Column, hit: Column) -> Column:
        end = hit["start"] + hit["width"]
        return F.struct((acc["total"] + F.greatest(F.lit(0), end - F.greatest(acc["end"], hit["start"]))).alias("total"),
                        F.greatest(acc["end"], end).alias("end"))

    return F.aggregate(F.array_sort(hits), F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")), step,
                       lambda acc: acc["total"])


def hash_run(words: Column, length: int):
    """Hash of the `length` words from a place on, places counting from 1."""
    return lambda place: F.xxhash64(F.slice(words, place, length))


def scan(docs: DataFrame, windows: DataFrame, widths: list[int]) -> DataFrame:
    """One row per document and one per verified hit; `windows` must fit a broadcast."""
    words, at = F.col("words"), F.col("at")
    # The first list holds one entry that no window matches: it keeps documents without hits.
    looked_up, runs, strides = [F.array(F.lit(0).cast("long"))], [], [1]
    for i, width in enumerate(widths, 1):
        length, stride = run_length(width)
        places = F.sequence(F.lit(1), F.size(words) - length + 1, F.lit(stride))
        looked_up.append(F.when(F.size(words) >= width, F.transform(places, hash_run(words, length))))
        offsets = F.sequence(F.lit(0), F.lit(stride - 1))
        runs.append(F.when(F.col("width") == width, F.arrays_zip(
            F.array_repeat(F.lit(i), stride).alias("list"), offsets.alias("offset"),
            F.transform(F.sequence(F.lit(1), F.lit(stride)), hash_run(F.col("window"), length)).alias("hash"))))
        strides.append(stride)
    positions = docs.select("key", "text_hash", "words", F.posexplode(F.array(*looked_up)).alias("list", "found")).select(
        "key", "text_hash", "words", "list", F.posexplode("found").alias("at", "hash"))
    if not widths:
        runs.append(F.lit(None).cast("array<struct<list: int, offset: int, hash: bigint>>"))
    listed = windows.select("window", "width", "items", F.explode(F.coalesce(*runs)).alias("run")).select(
        "window", "width", "items", "run.*")
    start = at * F.get(F.array(*[F.lit(x) for x in strides]), F.col("list")) - F.col("offset")
    same = (start >= 0) & (F.slice(words, F.greatest(start, F.lit(0)) + 1, F.col("width")) == F.col("window"))
    return positions.join(F.broadcast(listed), ["list", "hash"], "left").where((F.col("list") == 0) | same).select(
        "key", "text_hash", F.size(words).alias("n_words"), "items",
        F.when(F.col("list") > 0, F.struct(start.alias("start"), "width")).alias("hit"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, text_hash, n_words, n_hit, hits (start, width) and items.

    Rows that repeat a key and text give one row. Null and empty texts have no words and no
    hits; an empty benchmark hits nothing. Items without an id can hit but are not named.
    """
    windows = cut_lineage(benchmark_windows(benchmark, window))
    widths = {r["width"]: r["count"] for r in windows.groupBy("width").count().collect()}  # at most `window` rows
    passes = max(1, -(-sum(widths.values()) // WINDOWS_PER_PASS))
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("text_hash"), letter_words(F.col(text)).alias("words"))
    found = None
    for i in range(passes):
        part = scan(texts, windows.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == i), sorted(widths))
        found = part if found is None else found.unionAll(part)
    return found.groupBy("key", "text_hash").agg(
        F.max("n_words").cast("long").alias("n_words"), F.collect_set("hit").alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")).withColumn(
            "n_hit", covered(F.col("hits")).cast("long"))


def is_contaminated() -> Column:
    """At least a twentieth of the words are inside hits."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The clean documents, with their own columns."""
    found = contamination(docs, benchmark, window, key, text).where(is_contaminated()).select(
        F.col("key").alias("bad_key"), F.col("text_hash").alias("bad_hash"))
    match = F.xxhash64(docs[text]).eqNullSafe(F.col("bad_hash")) & docs[key].eqNullSafe(F.col("bad_key"))
    return docs.join(found, match, "left_anti")


def run_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(F.col("key").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
