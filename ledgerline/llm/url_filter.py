"""Judge urls by host and path rules, without a join against the rule list.

The rules live in a cascade of Bloom filters. The first filter holds the listed keys; the
second holds those keys of the corpus that the first lets pass by mistake, the third the
listed keys that the second catches by mistake, and so on until no mistake is left. Built
over every key that the corpus can ask for, the cascade answers exactly, and takes a few
bits per rule. It travels inside the query plan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import UPPER, cut_lineage
from ledgerline.sources.tables import read_table

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path; both empty for null or without ://."""
    whole = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(whole, URL, 1), UPPER, UPPER.lower()), F.regexp_extract(whole, URL, 2)


def rule_keys(host: Column, path: Column, labels: int, lengths: list[int]) -> Column:
    """All host-suffix and path-prefix pairs a rule could name, longest first.

    `labels` is the most labels of any rule's host, `lengths` are the path lengths of rules.
    """
    names = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.lit(labels), F.size(names))),
                           lambda n: F.array_join(F.slice(names, -n, n), "."))
    prefixes = F.transform(F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.char_length(path)),
                           lambda n: F.substring(path, F.lit(1), n))
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))
    return F.transform(F.sort_array(F.transform(keys, lambda k: F.struct(F.char_length(k).alias("n"), k.alias("key"))), False),
                       lambda x: x["key"])


class BloomCascade:
    """Exact membership in `listed` for every key of `universe` (frames with a `key` column)."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        inside = cut_lineage(universe.join(listed.distinct(), "key", "left_semi"))
        outside = cut_lineage(universe.join(listed, "key", "left_anti"))
        self.levels: list[tuple[int, int, list[int]]] = []
        count, others = inside.count(), outside.count()
        while count:
            # As few bits as leave about as many mistakes as there are keys.
            hashes = max(1, round(math.log2(max(2.0, others / count))))
            bits = 64 * max(1, math.ceil(count * hashes * 1.45 / 64))
            spots = inside.select(F.explode(self._spots(F.col("key"), len(self.levels), hashes, bits)).alias("spot"))
            words = spots.groupBy(F.floor(F.col("spot") / 64).alias("word")).agg(
                F.bit_or(F.expr("shiftleft(1L, cast(spot % 64 as int))")).alias("bits")).collect()  # `bits` / 64 rows at most
            filled = dict((r["word"], r["bits"]) for r in words)
            self.levels.append((hashes, bits, [filled.get(i, 0) for i in range(bits // 64)]))
            mistaken = cut_lineage(outside.where(self._passes(F.col("key"), len(self.levels) - 1)))
            inside, outside, others, count = mistaken, inside, count, mistaken.count()

    @staticmethod
    def _spots(key: Column, level: int, hashes: int, bits: int) -> Column:
        return F.array(*[F.pmod(F.xxhash64(F.lit(level), F.lit(i), key), F.lit(bits)) for i in range(hashes)])

    def _passes(self, key: Column, level: int) -> Column:
        hashes, bits, words = self.levels[level]
        table = F.expr(f"array({','.join(f'bigint({w})' if w > -2**63 else 'shiftleft(1L, 63)' for w in words)})")
        return F.forall(self._spots(key, level, hashes, bits),
                        lambda s: F.getbit(F.get(table, F.floor(s / 64).cast("int")), (s % 64).cast("int")) == 1)

    def holds(self, key: Column) -> Column:
        """The first filter that does not know the key decides: odd levels hold mistakes."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(~self._passes(key, level), F.lit(level % 2 == 1)).otherwise(answer)
        return answer


def judge_urls(pages: DataFrame, rules: dict[str, str], url: str = "url", default: str = "allow") -> DataFrame:
    """Pack each row as `row` and add host, path, rule and verdict.

    `rules` maps host/path to 'allow' or 'block'. A rule fits its host and all subdomains
    where the url's path starts with the rule's; the longest fitting rule wins. Urls without
    a host, or that no rule fits, get `default` and a null rule.
    """
    host, path = url_parts(F.col(url))
    parts = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    if not rules:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    split = [(rule.split("/", 1)[0], "/" + rule.split("/", 1)[1]) for rule in rules]
    keyed = parts.withColumn("keys", rule_keys(F.col("host"), F.col("path"), max(h.count(".") + 1 for h, _ in split),
                                               sorted({len(p) for _, p in split})))
    universe = cut_lineage(keyed.select(F.explode("keys").alias("key")).distinct())
    spark = pages.sparkSession
    listed = BloomCascade(spark.createDataFrame([(r,) for r in rules], "key string"), universe)
    blocked = BloomCascade(spark.createDataFrame([(r,) for r, v in rules.items() if v == "block"], "key string"), universe)
    fits = keyed.withColumn("rule", F.get(F.filter("keys", listed.holds), F.lit(0)))
    return fits.select("row", "host", "path", "rule", F.when(F.col("rule").isNull(), default).when(
        blocked.holds(F.col("rule")), "block").otherwise("allow").alias("verdict"))


def run_url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the url of every page."""
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules).select(
        "row.page_id", "host", "path", "rule", "verdict")
