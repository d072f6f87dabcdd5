"""Versions of products and sales over time: product history, rollback of faulty sales loads."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.functions.columns import ntz_lit
from ledgerline.plans.etl import CHANGE_COLUMNS, SALES_ORDER, SALES_TABLE, _warehouse, complete_sales, latest_per_key, sales_etl
from ledgerline.sinks.warehouse import Warehouse
from ledgerline.sources.tables import read_table

HISTORY_TABLE = "processed_data.product_history"


def product_history(catalog: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(versions, rejects): every version of every product, with the time it was valid.

    The catalog's row is version 0. Of changes to a product at one time the greatest change_id
    counts; copies of a change count once; changes without a product are rejects.
    """
    rejects = changes.where(F.col("product_id").isNull()).dropDuplicates(["change_id"])
    moments = changes.dropna(subset=["product_id"]).groupBy("product_id", "change_ts").agg(
        F.max_by(F.struct(*CHANGE_COLUMNS), "change_id").alias("row")).select("product_id", "row.*", F.col("change_ts").alias("valid_from"))
    first = catalog.select("product_id", *CHANGE_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("valid_from"))
    # A product that starts with a change has no version 0.
    order = Window.partitionBy("product_id").orderBy(F.col("valid_from").asc_nulls_first())
    everything = first.unionByName(moments)
    listed = F.max(F.col("valid_from").isNull()).over(Window.partitionBy("product_id"))
    return everything.select(
        "product_id", (F.row_number().over(order) - F.when(listed, 1).otherwise(0)).alias("version"), *CHANGE_COLUMNS, "valid_from",
        F.lead("valid_from").over(order).alias("valid_to")).withColumn("is_current", F.col("valid_to").isNull()), rejects


def rollback_sales(warehouse: Warehouse, purchases: DataFrame, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """Undo the sales loads of the extracts from `start` to before `end`.

    A stored sale from those extracts gets back the best version that another extract in `purchases`
    holds, or goes if there is none. The table changes in one step. Returns one row per changed
    sale: sale_id, action, amount_before and amount_after.
    """
    period = lambda df: (F.col("extraction_timestamp") >= ntz_lit(start)) & (F.col("extraction_timestamp") < ntz_lit(end))
    stored = warehouse.read(SALES_TABLE)
    faulty = stored.where(period(stored))
    others = purchases.where(~period(purchases)).join(faulty.select("sale_id"), "sale_id", "left_semi")
    order = [F.col(c).desc_nulls_last() for c in SALES_ORDER if c in stored.columns]
    restored = latest_per_key(complete_sales(others, stored.columns), "sale_id", order)
    report = faulty.select("sale_id", F.col("total_amount").alias("amount_before")).join(
        restored.select("sale_id", F.col("total_amount").alias("amount_after")), "sale_id", "left").select(
            "sale_id", F.when(F.col("amount_after").isNull(), "removed").otherwise("restored").alias("action"), "amount_before", "amount_after")
    changes = "analytics.sales_rollback"
    warehouse.replace(report, changes)
    if not warehouse.read(changes).isEmpty():
        warehouse.replace(stored.where(~period(stored)).unionByName(restored), SALES_TABLE)
    return warehouse.read(changes)


def run_product_history(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Write the product history, and changes without a product to a table of their own."""
    wh = _warehouse(spark, warehouse_root)
    versions, rejects = product_history(read_table(spark, tables_dir, "shop_products"), read_table(spark, tables_dir, "product_updates"))
    wh.append(rejects, "raw_data.product_change_rejects")
    wh.replace(versions, HISTORY_TABLE)
    return wh.read(HISTORY_TABLE)


def run_load_rollback(spark: SparkSession, tables_dir: str, start: _dt.datetime = _dt.datetime(2024, 11, 1),
                      end: _dt.datetime = _dt.datetime(2024, 12, 1), warehouse_root: str | None = None) -> DataFrame:
    """Load all sales, then take back those of the extracts of November 2024."""
    wh, purchases = _warehouse(spark, warehouse_root), read_table(spark, tables_dir, "purchases")
    sales_etl(spark, wh, purchases)
    return rollback_sales(wh, purchases, start, end)
