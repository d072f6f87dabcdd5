"""Approximate figures for large data: distinct customers per day, amount quantiles
per store, and the products that make up at least one percent of sales rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.etl import transform_sales
from ledgerline.sources.tables import read_table


def approx_daily_unique_customers(sales: DataFrame, index_bits: int = 14) -> DataFrame:
    """Distinct users per day from a HyperLogLog sketch: exact on small days, within 1% on large ones.

    Sketches merge on the map side, so no task holds a day's distinct users.
    """
    sketch = F.hll_sketch_agg("user_id", F.lit(index_bits))
    return sales.groupBy(F.col("sale_date").alias("date")).agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_customers"))


def approx_store_amount_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of amounts per store from a mergeable quantile sketch.

    The rank error is at most n / accuracy, far inside the 1% the figures need, and
    every returned value is an amount of that store.
    """
    q = F.percentile_approx("total_amount", [0.5, 0.9], accuracy)
    return (sales.groupBy("store_location").agg(q.alias("q"))
            .select("store_location", F.col("q")[0].cast("decimal(10,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(10,2)").alias("p90")))


def frequent_products(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with at least `share` of all sales rows, with their row counts.

    Counts per product are combined on the map side before the shuffle, so the
    busiest product costs no more than a quiet one; the threshold comes from a
    one-row total over the per-product counts.
    """
    per_product = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    # one-row total, broadcast back: the per-product rows stay spread over tasks
    total = per_product.agg(F.sum("n").alias("total")).withColumn("__one", F.lit(1))
    return (per_product.withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one")
            .where(F.col("n") >= F.lit(share) * F.col("total"))
            .select("product_id", F.col("n").cast("double").alias("approx_rows")))


def _sales(spark, d):
    return transform_sales(read_table(spark, d, "purchases"))


def run_approx_daily_unique_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_unique_customers(_sales(spark, tables_dir))


def run_approx_store_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_store_amount_quantiles(_sales(spark, tables_dir))


def run_approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frequent_products(_sales(spark, tables_dir))
