"""The warehouse's eight typed tables in three layers, with column defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.sinks.warehouse import Warehouse


def _schema(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


NOW = "localtimestamp()"

# table -> (schema DDL, primary key, defaults as SQL expressions)
WAREHOUSE_TABLES = {
    "raw_data.users": (
        "user_id string, name string, email string, age int, gender string, location string, "
        "registration_date date, last_active date, source_file string, extraction_timestamp timestamp_ntz",
        ["user_id"], {"extraction_timestamp": NOW}),
    "raw_data.products": (
        "product_id string, name string, category string, price decimal(10,2), description string, "
        "brand string, created_date date, updated_date date, source_file string, extraction_timestamp timestamp_ntz",
        ["product_id"], {"extraction_timestamp": NOW}),
    "raw_data.sales": (
        "sale_id string, user_id string, product_id string, quantity int, unit_price decimal(10,2), "
        "total_amount decimal(10,2), sale_date date, store_location string, payment_method string, "
        "source_file string, extraction_timestamp timestamp_ntz",
        ["sale_id"], {"extraction_timestamp": NOW}),
    "processed_data.user_analytics": (
        "user_id string, name string, age_group string, location string, total_purchases bigint, "
        "total_spent decimal(20,2), avg_purchase_value decimal(10,2), favorite_category string, "
        "customer_lifetime_days int, last_purchase_date date, first_purchase_date date, is_active boolean, "
        "processing_date timestamp_ntz",
        ["user_id"], {"total_purchases": "0", "total_spent": "0.00", "avg_purchase_value": "0.00",
                      "is_active": "true", "processing_date": NOW}),
    "processed_data.product_analytics": (
        "product_id string, name string, category string, brand string, total_sales bigint, "
        "total_revenue decimal(20,2), avg_price decimal(10,2), unique_customers bigint, "
        "top_locations array<string>, processing_date timestamp_ntz",
        ["product_id"], {"total_sales": "0", "total_revenue": "0.00", "unique_customers": "0",
                         "processing_date": NOW}),
    "processed_data.sales_analytics": (
        "date date, total_sales bigint, total_revenue decimal(20,2), avg_order_value decimal(10,2), "
        "unique_customers bigint, unique_products bigint, top_category string, top_location string, "
        "processing_date timestamp_ntz",
        ["date"], {"total_sales": "0", "total_revenue": "0.00", "avg_order_value": "0.00",
                   "unique_customers": "0", "unique_products": "0", "processing_date": NOW}),
    "analytics.etl_job_logs": (
        "job_name string, job_type string, start_time timestamp_ntz, end_time timestamp_ntz, status string, "
        "records_processed bigint, records_loaded bigint, error_message string, metadata string, "
        "created_at timestamp_ntz",
        None, {"records_processed": "0", "records_loaded": "0", "created_at": NOW}),
    "analytics.data_quality_metrics": (
        "table_name string, metric_name string, metric_value decimal(20,4), threshold_value decimal(20,4), "
        "status string, measured_at timestamp_ntz, details string",
        None, {"measured_at": NOW}),
}


def warehouse_init(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Create the three layers and eight tables if missing; safe to run again.

    Returns one row per table: whether this run created it and its column count.
    """
    rows = []
    for table, (ddl, key, defaults) in WAREHOUSE_TABLES.items():
        schema = _schema(ddl)
        created = warehouse.create(table, schema, if_exists="ignore", primary_key=key, defaults=defaults)
        rows.append((table, created, len(schema.fields), ",".join(key or [])))
    return spark.createDataFrame(rows, "table_name string, created boolean, columns int, primary_key string")
