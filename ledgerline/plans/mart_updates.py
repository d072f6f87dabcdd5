"""Bring the marts up to date after new sales extracts, without building them anew.

Only users, products and days that the new extracts mention are computed again, and of these only
rows with a changed value are written. All other mart rows keep their processing time, so readers
can fetch what changed since they last looked.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import ntz_lit
from ledgerline.plans.etl import _warehouse, complete_sales, latest_sales
from ledgerline.plans.marts import (
    DAILY_MART, DEFAULT_AS_OF, PRODUCT_MART, USER_MART, cleaned_inputs, daily_sales_analytics, mart_refresh,
    mart_sales, product_analytics, user_analytics,
)
from ledgerline.runtime import now_ntz, written_once
from ledgerline.sinks.warehouse import Warehouse
from ledgerline.sources.tables import read_table

CHANGES_TABLE = "analytics.mart_changes"


def changed_rows(stored: DataFrame, computed: DataFrame, key: str, revenue: str) -> DataFrame:
    """Computed rows that are new or differ from the stored ones in more than their processing time.

    Adds __change ('inserted' or 'updated') and __before, the stored revenue. Nulls are equal.
    """
    values = [c for c in computed.columns if c not in (key, "processing_date")]
    old = stored.select(F.col(key).alias("__key"), F.struct(*values).alias("__old"))
    same = F.struct(*values).eqNullSafe(F.col("__old"))
    return (computed.join(old, F.col(key) == F.col("__key"), "left").where(~same)
            .select(*computed.columns, F.when(F.col("__key").isNull(), "inserted").otherwise("updated").alias("__change"),
                    F.col(f"__old.{revenue}").alias("__before")))


def update_marts(warehouse: Warehouse, users: DataFrame, products: DataFrame, extracts: DataFrame, since: _dt.datetime,
                 as_of=DEFAULT_AS_OF, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Apply the sales extracted from `since` on to the three marts, which hold the earlier ones.

    `extracts` are all complete sales rows, older versions included. A new version of a sale can
    take it away from another user, product or day, so those of its old versions are computed too.
    Returns the changed mart rows, also kept in `analytics.mart_changes`. A rerun after a stop finds
    the marts already updated equal and changes the others; it lists only those.
    """
    spark, run_ts = warehouse.spark, run_ts or now_ntz()
    new = extracts.where(F.col("extraction_timestamp") >= ntz_lit(since)).select("sale_id").distinct()
    moved = extracts.join(new, "sale_id", "left_semi").select("user_id", "product_id", "sale_date").distinct()
    with written_once(spark, moved, mart_sales(latest_sales(extracts))) as (touched, sales):
        def of(df: DataFrame, key: str) -> DataFrame:
            return df.join(touched.select(key).distinct(), key, "left_semi")

        marts = [
            (USER_MART, "user_id", "total_spent",
             user_analytics(of(users, "user_id"), products, of(sales, "user_id"), as_of, run_ts)),
            (PRODUCT_MART, "product_id", "total_revenue",
             product_analytics(of(products, "product_id"), of(sales, "product_id"), run_ts)),
            (DAILY_MART, "date", "total_revenue", daily_sales_analytics(products, of(sales, "sale_date"), run_ts)),
        ]
        found = [changed_rows(warehouse.read(table), computed, key, revenue) for table, key, revenue, computed in marts]
        with written_once(spark, *found) as changes:
            report = None
            for (table, key, revenue, _), rows in zip(marts, changes):
                part = rows.select(F.lit(table.split(".")[1]).alias("mart"), F.col(key).cast("string").alias("row_key"),
                                   F.col("__change").alias("change"), F.col("__before").alias("revenue_before"),
                                   F.col(revenue).alias("revenue_after"))
                report = part if report is None else report.unionByName(part)
            warehouse.replace(report, CHANGES_TABLE)
            for (table, key, _, _), rows in zip(marts, changes):
                if not rows.isEmpty():
                    warehouse.upsert(rows.drop("__change", "__before"), table, [key])
    return warehouse.read(CHANGES_TABLE)


def run_mart_delta_refresh(spark: SparkSession, tables_dir: str, since: _dt.datetime = _dt.datetime(2025, 1, 1),
                           warehouse_root: str | None = None) -> DataFrame:
    """Fill the marts from the sales extracted before `since`, then apply the later extracts."""
    wh = _warehouse(spark, warehouse_root)
    users, products = cleaned_inputs(spark, tables_dir, ("users", "products"))
    with written_once(spark, users, products, complete_sales(read_table(spark, tables_dir, "purchases"))) as (users, products, extracts):
        earlier = extracts.where(F.col("extraction_timestamp") < ntz_lit(since))
        with written_once(spark, mart_sales(latest_sales(earlier))) as (sales,):
            mart_refresh(spark, wh, users, products, sales)
        return update_marts(wh, users, products, extracts, since)
