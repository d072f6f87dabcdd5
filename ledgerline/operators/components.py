"""Groups of values that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.runtime import remove_own, scratch_root


def _to_lowest_neighbour(links: DataFrame) -> DataFrame:
    """Link every greater neighbour of a value to the lowest value around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    return both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()


def _lower_neighbours_together(links: DataFrame) -> DataFrame:
    """Link a value and all its lower neighbours to the lowest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    pairs = links.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    return pairs.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every value in the two columns of `links`; component is its group's smallest value.

    Two alternating steps hang every value under a lower one until each group is a star around its
    smallest value. A chain of n links needs about log n rounds. Each round is written to the
    session's scratch folder, where the last one, which the result reads, stays. Null values and links
    of a value with itself link nothing.
    """
    spark, (a, b) = links.sparkSession, links.columns
    root, done = scratch_root(spark, "components"), None
    current = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), (F.col(a) != F.col(b)).alias("real")).where("real").drop("real").distinct()
    schema, step = current.schema, 0
    while True:
        current.write.parquet(f"{root}/{step}")
        current = spark.read.schema(schema).parquet(f"{root}/{step}")
        if step:
            remove_own(spark, f"{root}/{step - 1}")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == done:
            break
        done, step = state, step + 1
        current = _lower_neighbours_together(_to_lowest_neighbour(current))
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
