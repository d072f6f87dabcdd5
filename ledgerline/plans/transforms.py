"""Runners that apply the cleaning, casting, filter, feature and grouping operators
to the raw tables, each with the configuration a job would pass."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.aggregate import aggregate_data, preview_rows
from ledgerline.operators.clean import cast_types, clean_data, fill_median, fill_mode
from ledgerline.operators.features import create_features
from ledgerline.operators.filters import filter_data
from ledgerline.sources.catalog import sql_query, table_profile
from ledgerline.sources.tables import read_table

USER_TYPE_MAPPING = {
    "user_id": "int64",
    "age": "float64",
    "registration_date": "datetime",
    "gender": "category",
    "nickname": "int32",
}

SALES_AGGREGATIONS = {
    "total_amount": ["sum", "mean", "count"],
    "quantity": ["max", "nunique"],
    "sale_id": ["size"],
}

SALES_FEATURES = {
    "line_value": {"type": "derived", "expression": "quantity * unit_price"},
    "discount": {"type": "derived", "expression": "line_value - total_amount"},
}

STORE_SALES_SQL = (
    "select sale_id, user_id, total_amount, sale_date from purchases "
    "where store_location = :store and total_amount >= :min_amount"
)


def run_fill_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_median(read_table(spark, tables_dir, "shop_users"))


def run_fill_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_mode(read_table(spark, tables_dir, "shop_users"))


def run_clean_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_data(read_table(spark, tables_dir, "shop_users"), handle_missing="fill")


def run_cast_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cast_types(read_table(spark, tables_dir, "shop_users"), USER_TYPE_MAPPING)


def run_filter_in_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_data(read_table(spark, tables_dir, "purchases"),
                       {"payment_method": {"values": ["Credit Card", "Debit Card", None]}})


def run_filter_not_in_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_data(read_table(spark, tables_dir, "purchases"),
                       {"store_location": {"not_values": ["Online", "Harborview"]}})


def run_filter_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_data(read_table(spark, tables_dir, "purchases"),
                       {"payment_method": "Gift Card", "store_location": "Online", "coupon_code": "X"})


def run_derived_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return create_features(read_table(spark, tables_dir, "purchases"), SALES_FEATURES)


def run_date_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return create_features(read_table(spark, tables_dir, "purchases"),
                           {"sale_date": {"type": "date_features", "column": "sale_date"}})


def run_aggregate_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate_data(read_table(spark, tables_dir, "purchases"),
                          ["store_location", "payment_method"], SALES_AGGREGATIONS)


def run_preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return preview_rows(read_table(spark, tables_dir, "shop_products"), n, "product_id")


def run_sql_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    read_table(spark, tables_dir, "purchases").createOrReplaceTempView("purchases")
    return sql_query(spark, STORE_SALES_SQL, {"store": "Online", "min_amount": Decimal("100.00")})


def run_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    read_table(spark, tables_dir, "purchases").createOrReplaceTempView("purchases")
    profile, _sample, _error = table_profile(spark, "purchases")
    return profile


# ---- reference SQL -------------------------------------------------------------

FILTER_IN_LIST_SQL = """
SELECT * FROM purchases WHERE payment_method IN ('Credit Card', 'Debit Card') OR payment_method IS NULL"""

FILTER_NOT_IN_LIST_SQL = """
SELECT * FROM purchases WHERE store_location NOT IN ('Online', 'Harborview') OR store_location IS NULL"""

FILTER_EQUALS_SQL = """
SELECT * FROM purchases WHERE payment_method = 'Gift Card' AND store_location = 'Online'"""

SQL_QUERY_SQL = """
SELECT sale_id, user_id, total_amount, sale_date FROM purchases
WHERE store_location = 'Online' AND total_amount >= 100.00"""

AGGREGATE_DATA_SQL = """
SELECT store_location, payment_method,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS total_amount_sum,
       CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS total_amount_mean,
       count(total_amount) AS total_amount_count, max(quantity) AS quantity_max,
       count(DISTINCT quantity) AS quantity_nunique, count(*) AS sale_id_size
FROM purchases WHERE store_location IS NOT NULL AND payment_method IS NOT NULL
GROUP BY store_location, payment_method ORDER BY store_location, payment_method"""
