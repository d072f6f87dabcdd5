"""Pre-load checks on the raw tables and the quality gate on the loaded ones."""

from __future__ import annotations

import datetime as _dt
import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.quality import (
    check_foreign_keys, check_type_bounds, check_unique, conform_not_null, validate_data,
)
from ledgerline.plans.etl import _warehouse, transform_products, transform_sales, transform_users
from ledgerline.sinks.warehouse import Warehouse
from ledgerline.sources.tables import read_table

log = logging.getLogger("ledgerline.quality")

SALES_RULES = {
    "sale_id": {"not_null": True},
    "user_id": {"not_null": True},
    "total_amount": {"not_null": True, "range": [0, 100000]},
    "quantity": {"range": [1, 100]},
    "payment_method": {"allowed_values": ["Bank Transfer", "Cash", "Credit Card", "Debit Card",
                                          "Gift Card", "Store Credit"]},
}

# Warehouse text column lengths in characters; description has no limit.
USER_LIMITS = {"user_id": 50, "name": 255, "email": 255, "gender": 10, "location": 255, "source_file": 255}
PRODUCT_LIMITS = {"product_id": 50, "name": 255, "category": 100, "brand": 100}
SALES_LIMITS = {"sale_id": 50, "user_id": 50, "product_id": 50, "store_location": 255,
                "payment_method": 50, "source_file": 255}

SALES_NOT_NULL = ["sale_id", "user_id", "product_id", "quantity", "unit_price", "total_amount", "sale_date"]

METRICS_TABLE = "analytics.data_quality_metrics"
METRICS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("metric_name", T.StringType()),
    T.StructField("metric_value", T.DecimalType(20, 4)),
    T.StructField("threshold_value", T.DecimalType(20, 4)),
    T.StructField("status", T.StringType()),
    T.StructField("measured_at", T.TimestampNTZType()),
    T.StructField("details", T.StringType()),
])


class QualityGateError(RuntimeError):
    pass


def quality_metrics(users: DataFrame, products: DataFrame, sales: DataFrame,
                    measured_at: _dt.datetime | None = None) -> DataFrame:
    """Four metric rows: three row counts (> 0) and invalid sale amounts (<= 0).

    The two sales figures come from one aggregation.
    """
    spark = sales.sparkSession
    measured_at = measured_at or _dt.datetime.now().replace(tzinfo=None)
    s = sales.agg(F.count(F.lit(1)).alias("n"),
                  F.count_if(F.col("total_amount").isNull() | (F.col("total_amount") <= 0)).alias("bad")).first()
    checks = [
        ("raw_data.users", "total_users", users.count(), 0, "gt"),
        ("raw_data.products", "total_products", products.count(), 0, "gt"),
        ("raw_data.sales", "total_sales", s["n"], 0, "gt"),
        ("raw_data.sales", "invalid_sale_amounts", s["bad"], 0, "le"),
    ]
    from decimal import Decimal
    rows = []
    for table, name, value, threshold, op in checks:
        ok = value > threshold if op == "gt" else value <= threshold
        details = json.dumps({"check": name, "comparison": ">" if op == "gt" else "<=",
                              "value": value, "threshold": threshold})
        rows.append((table, name, Decimal(value), Decimal(threshold), "pass" if ok else "fail",
                     measured_at, details))
    return spark.createDataFrame(rows, METRICS_SCHEMA)


def quality_gate(warehouse: Warehouse, users: DataFrame, products: DataFrame, sales: DataFrame,
                 measured_at: _dt.datetime | None = None) -> DataFrame:
    """Append every metric row, then raise once naming each failed check."""
    metrics = quality_metrics(users, products, sales, measured_at)
    warehouse.append(metrics, METRICS_TABLE)
    failed = metrics.where(F.col("status") == "fail").collect()
    if failed:
        names = ", ".join(f"{r['metric_name']}={r['metric_value']} (threshold {r['threshold_value']})"
                          for r in failed)
        raise QualityGateError(f"data quality checks failed: {names}")
    return metrics


def run_quality_gate(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Gate the cleaned loads; returns the metric rows appended to the metrics table."""
    warehouse = _warehouse(spark, warehouse_root)
    users = transform_users(read_table(spark, tables_dir, "shop_users"))
    products = transform_products(read_table(spark, tables_dir, "shop_products"))
    sales = transform_sales(read_table(spark, tables_dir, "purchases"))
    try:
        quality_gate(warehouse, users, products, sales)
    except QualityGateError as exc:
        log.error("%s", exc)
    return warehouse.read(METRICS_TABLE)


def run_validate_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    _data, report = validate_data(read_table(spark, tables_dir, "purchases"), SALES_RULES)
    return report


def run_check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    users = read_table(spark, tables_dir, "shop_users")
    return check_unique([
        ("shop_users", users, "user_id"),
        ("shop_users", users, "email"),
        ("shop_products", read_table(spark, tables_dir, "shop_products"), "product_id"),
        ("purchases", read_table(spark, tables_dir, "purchases"), "sale_id"),
    ])


def conform_schema(warehouse: Warehouse, sales: DataFrame,
                   quarantine_table: str = "raw_data.sales_rejects") -> DataFrame:
    """Mark rows against the sales table's not-null rules; rejects go to quarantine."""
    marked = conform_not_null(sales, SALES_NOT_NULL)
    warehouse.append(marked.where(~F.col("valid")), quarantine_table)
    return marked


def run_conform_schema(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    return conform_schema(_warehouse(spark, warehouse_root), read_table(spark, tables_dir, "purchases"))


def run_check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_foreign_keys(read_table(spark, tables_dir, "purchases"), [
        ("user_id", read_table(spark, tables_dir, "shop_users"), "user_id"),
        ("product_id", read_table(spark, tables_dir, "shop_products"), "product_id"),
    ])


def run_check_type_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_type_bounds([
        ("shop_users", read_table(spark, tables_dir, "shop_users"), USER_LIMITS),
        ("shop_products", read_table(spark, tables_dir, "shop_products"), PRODUCT_LIMITS),
        ("purchases", read_table(spark, tables_dir, "purchases"), SALES_LIMITS),
    ])


# ---- reference SQL -------------------------------------------------------------

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'user_id' AS "constraint", user_id AS value, count(*) AS sales_rows FROM purchases
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM shop_users WHERE user_id IS NOT NULL)
GROUP BY user_id
UNION ALL
SELECT 'product_id', product_id, count(*) FROM purchases
WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)
GROUP BY product_id"""

CHECK_UNIQUE_SQL = """
SELECT 'shop_users' AS table_name, 'user_id' AS column_name, user_id AS value, count(*) AS occurrences
FROM shop_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'shop_users', 'email', email, count(*) FROM shop_users WHERE email IS NOT NULL
GROUP BY email HAVING count(*) > 1
UNION ALL
SELECT 'shop_products', 'product_id', product_id, count(*) FROM shop_products WHERE product_id IS NOT NULL
GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'purchases', 'sale_id', sale_id, count(*) FROM purchases WHERE sale_id IS NOT NULL
GROUP BY sale_id HAVING count(*) > 1"""
