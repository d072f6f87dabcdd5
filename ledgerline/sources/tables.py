"""Read the shop's raw tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHOP_TABLES = (
    "shop_users",
    "shop_products",
    "purchases",
    "product_updates",
    "api_responses",
    "landed_files",
    "step_log",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table, stored as `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def register_views(spark: SparkSession, tables_dir: str, names=SHOP_TABLES) -> None:
    """Expose tables to SQL under their own names."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
