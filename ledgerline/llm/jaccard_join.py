"""Link documents whose sets of word n-grams are nearly equal, and group what is linked.

Exact on every pair, without comparing all pairs:

1. Documents with equal sets become one. Each set's smallest token hashes, its prefix, are
   indexed. Prefixes are extended so far that two sets that link share SHARED tokens of them.
2. A token that few prefixes hold is an index key by itself. That finds every link of a set
   with fewer than SHARED frequent tokens in its prefix, since one of the shared ones is rare.
   For other sets, the index is extended to the whole set: its tokens are split into classes
   by their leading hash bits until a class is so small that sets which link must agree on
   all of some class. All tokens of a class together are one key. That tells copies from
   documents that only share a passage.
3. Candidates under a key are verified on their whole sets, first each against one pivot of
   the key. After that only pairs between different groups are left to verify, so a large
   group of copies costs its size, not its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ledgerline.llm.common import UPPER, cut_lineage
from ledgerline.runtime import ship_package
from ledgerline.sources.tables import read_table

#: Prefixes that may hold a token before it counts as frequent.
FREQUENT = 20
#: Tokens that the prefixes of linked sets have in common, or all shared ones of smaller sets.
SHARED = 10
#: Ids that may be broadcast, 8 bytes each; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000

#: Lower-cases A-Z and turns the other five kinds of ASCII white space into spaces.
PLAIN = bytes.maketrans(UPPER.encode() + b"\t\n\x0b\x0c\r", UPPER.lower().encode() + b"     ")
#: Characters of text whose sets are built together.
TEXT_AT_ONCE = 500_000
#: Bits of a set's sketch, kept as 64-bit numbers.
SKETCH_BITS = 1024
SKETCH = [f"s{i}" for i in range(SKETCH_BITS // 64)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finishing steps of a common integer hash)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs that begin where `changes` is true."""
    starts = np.flatnonzero(changes)
    return starts, np.diff(np.r_[starts, len(changes)])


def token_sets(texts: list[str], n: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its word n-grams; of all its words where there are fewer."""
    raw = [text.encode("utf-8", "surrogatepass").translate(PLAIN) for text in texts]
    data = np.frombuffer(b" ".join(raw) + b" ", dtype=np.uint8)
    inside = data != 32
    begins = np.flatnonzero(inside & np.r_[True, ~inside[:-1]])
    lengths = np.flatnonzero(~inside & np.r_[False, inside[:-1]]) - begins
    if not len(begins):
        return [np.zeros(0, dtype=np.uint64) for _ in texts]
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    letters = mixed((place.astype(np.uint64) << np.uint64(8)) + data[inside] + np.uint64(1))
    words = mixed(np.add.reduceat(letters, first))
    ends = np.searchsorted(begins, np.cumsum([len(r) + 1 for r in raw]))
    sets = []
    for start, end in zip([0, *ends[:-1]], ends):
        size = min(n, end - start)
        grams = np.zeros(max(0, end - start - size + 1) if size else 0, dtype=np.uint64)
        for i in range(size):
            grams = grams * np.uint64(0x9E3779B97F4A7C15) + words[start + i:start + i + len(grams)]
        grams = np.sort(mixed(grams + np.uint64(size)) >> np.uint64(1))  # 63 bits: the same order in Spark's signed numbers
        sets.append(grams[np.r_[True, grams[1:] != grams[:-1]]] if len(grams) else grams)
    return sets


def class_keys(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """One key per token class of each sorted set.

    Where two sets link, some half of them links as well, and some half of that, down to a
    class of so few tokens that one difference would break the link. That class is equal in
    both. So classes of at most `most` tokens are keys if the class above could still differ.
    """
    most = -(-100 // (100 - percent)) - 1  # tokens in a union that no difference may touch
    least = -(-percent * (most + 1) // 100)
    tokens = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    spread, keys, owners = mixed(tokens), [], []
    for depth in range(64):
        if not len(tokens):
            break
        half = tokens >> np.uint64(63 - depth)
        starts, sizes = runs(np.r_[True, (half[1:] != half[:-1]) | (owner[1:] != owner[:-1])])
        small = sizes <= most
        keys.append(mixed(np.add.reduceat(spread, starts)[small] + mixed(half[starts][small] + np.uint64(depth << 56))))
        owners.append(owner[starts][small])
        divided = np.repeat(sizes >= least, sizes)
        tokens, owner, spread = tokens[divided], owner[divided], spread[divided]
    if not keys:
        return sets
    order = np.argsort(np.concatenate(owners), kind="stable")
    ends = np.searchsorted(np.concatenate(owners)[order], np.arange(1, len(sets)))
    return np.split(np.concatenate(keys)[order], ends)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Per set, for each bit whether an odd number of tokens falls on it.

    Two sketches differ in at most as many bits as their sets have differing tokens.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bits = (np.concatenate(sets) % np.uint64(SKETCH_BITS)).astype(np.int64) + owner * SKETCH_BITS
    odd = (np.bincount(bits, minlength=len(sets) * SKETCH_BITS) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64).reshape(len(sets), -1)


def per_text(docs: DataFrame, columns, schema: str) -> DataFrame:
    """(doc, body) rows to doc and the columns made from lists of texts."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("body").to_pylist()
            start = size = 0
            for i, text in enumerate(texts, 1):
                size += len(text)
                if size >= TEXT_AT_ONCE or i == len(texts):
                    made = columns(texts[start:i])
                    yield pa.RecordBatch.from_arrays([batch.column("doc").slice(start, i - start), *made.values()], names=["doc", *made])
                    start, size = i, 0

    return docs.mapInArrow(run, f"doc {docs.schema['doc'].dataType.simpleString()}, {schema}")


def lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).view(np.int64)))


def indexed(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per (doc, body) row: set size, set hash, sketch and prefix tokens."""
    def columns(texts: list[str]) -> dict:
        from xxhash import xxh3_64_intdigest

        sets = token_sets(texts, n)
        return {
            "size": pa.array([len(s) for s in sets], pa.int64()),
            "same": pa.array(np.array([xxh3_64_intdigest(s.tobytes()) for s in sets], dtype=np.uint64).view(np.int64)),
            **dict(zip(SKETCH, map(pa.array, np.ascontiguousarray(sketches(sets).T)))),
            "prefix": lists([s[:len(s) - -(-percent * len(s) // 100) + SHARED] for s in sets]),
        }

    return per_text(docs, columns, f"size bigint, same bigint, {' bigint, '.join(SKETCH)} bigint, prefix array<bigint>")


def groups(links: DataFrame) -> DataFrame:
    """(doc, component) for every linked document: the smallest document it can reach.

    Every step hangs a document's larger neighbours, then its smaller ones, on the smallest
    of them, until only stars are left; their number of steps grows with the logarithm.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = cut_lineage(small.where("a > b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("doc"), F.col("b").alias("component"))
        before = state


def prefixes_allow(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Drop the pairs whose prefixes alone differ in more tokens than linked sets may.

    Up to the smaller of their last tokens, both prefixes hold all tokens of their sets. So a
    tenth of the tokens rules out nearly all pairs of long texts that only share a key.
    """
    own = lambda side, name: sets.select(F.col("doc").alias(side), F.struct("size", "prefix").alias(name))
    both = pairs.join(own("b", "y"), "b").join(own("a", "x"), "a")
    last = F.least(F.element_at("x.prefix", -1), F.element_at("y.prefix", -1))
    within = lambda name: F.size(F.filter(f"{name}.prefix", lambda token: token <= last))
    apart = within("x") + within("y") - 2 * F.size(F.array_intersect("x.prefix", "y.prefix"))
    return both.where((100 + percent) * apart <= (100 - percent) * (F.col("x.size") + F.col("y.size"))).select("a", "b")


def only(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of `docs` whose `doc` is among the distinct `ids`, or with left_anti the others."""
    ids = cut_lineage(ids)
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc", how)


def verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets link."""
    members = lambda: pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()
    pairs = cut_lineage(pairs.distinct())
    pairs = cut_lineage(prefixes_allow(pairs, only(sets, members()), percent))
    wanted = only(docs, members())
    whole = per_text(wanted, lambda texts: {"tokens": lists(token_sets(texts, n))}, "tokens array<bigint>")
    first = pairs.join(whole.select(F.col("doc").alias("b"), F.col("tokens").alias("right")), "b")
    both = first.join(whole.select(F.col("doc").alias("a"), F.col("tokens").alias("left")), "a")
    shared = F.size(F.array_intersect("left", "right"))
    return both.select("a", "b", shared.alias("shared"), (F.size("left") + F.size("right")).alias("total")).where(
        f"100 * shared >= {percent} * (total - shared)").select("a", "b")


def may_link(percent: int) -> Column:
    """False only where sizes or sketches rule out that the sets of columns x_* and y_* link.

    A quarter of the sketch rejects most pairs, before the rest is looked at.
    """
    small, large = F.least("x_size", "y_size"), F.greatest("x_size", "y_size")
    near = 100 * small >= percent * large
    for part in (SKETCH[:len(SKETCH) // 4], SKETCH):
        apart = sum((F.bit_count(F.col(f"x_{s}").bitwiseXOR(F.col(f"y_{s}"))) for s in part), F.lit(0))
        near &= (100 + percent) * apart <= (100 - percent) * (small + large)
    return near


def near_copies(docs: DataFrame, n: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, n_shingles and component, the smallest key it can reach by links.

    Sets link when they share at least `percent` of their union. Null and empty texts have no
    set and link with nothing, nor do rows with a null key. Rows that repeat a key count as
    one document.
    """
    texts = docs.select(F.col(key).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("body"))
    index = cut_lineage(indexed(texts, n, percent))
    alike = index.where("size > 0 and doc is not null").groupBy("same", "size").agg(F.min("doc").alias("doc"), F.count("*").alias("copies"))
    alike = cut_lineage(alike.where("copies > 1"))
    extra = index.where("size > 0").select("doc", "same", "size").join(alike.withColumnRenamed("doc", "kept"), ["same", "size"]).where("doc != kept")
    sets = only(index.where("size > 0 and doc is not null"), extra.select("doc").distinct(), "left_anti")

    # Keys that only one set holds lead nowhere, and most keys are such.
    in_key = W.partitionBy("key")
    tokens = cut_lineage(sets.select("doc", F.explode("prefix").alias("key")).withColumn(
        "holders", F.count("*").over(in_key)).where("holders > 1"))
    often = tokens.where(f"holders > {FREQUENT}").groupBy("doc").count().join(index.select("doc", "size"), "doc").where(
        f"count >= least({SHARED}, ceil({percent} * size / 100))").select("doc").distinct()
    # Class keys are many, so they are made from the texts here instead of being stored and joined.
    classed = per_text(only(texts, often), lambda bodies: {"classes": lists(class_keys(token_sets(bodies, n), percent))}, "classes array<bigint>")
    classes = classed.select("doc", F.explode("classes").alias("key")).withColumn(
        "holders", F.count("*").over(in_key)).where("holders > 1")
    described = lambda side: index.select("doc", *[F.col(c).alias(f"{side}_{c}") for c in ("size", *SKETCH)])
    keys = cut_lineage(tokens.where(f"holders <= {FREQUENT}").unionAll(classes).select("key", "doc"))

    pivots = keys.withColumn("pivot", F.min("doc").over(in_key)).where("doc != pivot").select("pivot", "doc").distinct()
    near = pivots.join(described("y"), "doc").join(described("x").withColumnRenamed("doc", "pivot"), "pivot").where(may_link(percent))
    links = cut_lineage(verified(near.select(F.col("pivot").alias("a"), F.col("doc").alias("b")), index, texts, n, percent))

    # The pivot has met every other set of its key, so pairs are left among the others only.
    grouped = keys.join(groups(links), "doc", "left").select("key", "doc", F.coalesce("component", "doc").alias("component"))
    others = grouped.withColumn("pivot", F.min("doc").over(in_key)).where("doc != pivot").drop("pivot")
    several = cut_lineage(others.withColumn("main", F.min("component").over(in_key)).withColumn(
        "last", F.max("component").over(in_key)).where("main < last").drop("last").join(described("y"), "doc"))
    x = several.where("component != main").select("key", F.col("doc").alias("x_doc"), F.col("component").alias("x_component"),
                                                  *[F.col(f"y_{c}").alias(f"x_{c}") for c in ("size", *SKETCH)])
    across = x.join(several, "key").where((F.col("component") < F.col("x_component")) & may_link(percent))
    more = verified(across.select(F.col("x_doc").alias("a"), F.col("doc").alias("b")), index, texts, n, percent)
    joined = groups(links.unionAll(more))

    # Copies of a set follow the one that stands for them.
    named = alike.join(joined, "doc", "left").select("same", "size", F.coalesce("component", "doc").alias("of_copies"))
    return index.join(named, ["same", "size"], "left").join(joined, "doc", "left").select(
        F.col("doc").alias(key), F.col("size").alias("n_shingles"), F.coalesce("of_copies", "component", "doc").alias("component"))


def drop_near_copies(docs: DataFrame, **options) -> DataFrame:
    """One document of each group, the one with the smallest key, with its own columns."""
    copies = near_copies(docs, **options).where("component != doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def run_jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_copies(read_table(spark, tables_dir, "documents"), n=3, percent=90).withColumnRenamed("component", "component_id")
