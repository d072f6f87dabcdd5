"""Load jobs for the raw layer: users, products and sales.

Each job is a transform (clean and select the rows to load) plus a load into a
warehouse table, with row counts logged for the extract, transform and load steps.
Counts come from `Observation`s on the plans that run anyway, not extra scans.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.operators.clean import clean_data, dense_columns, drop_null_rows, q
from ledgerline.plans.runlog import RunLog
from ledgerline.runtime import scratch_root
from ledgerline.sinks.warehouse import Warehouse
from ledgerline.plans.reference_sql import LOADED_PRODUCTS, LOADED_SALES, LOADED_USERS
from ledgerline.sources.tables import read_table

USERS_TABLE = "raw_data.users"
PRODUCTS_TABLE = "raw_data.products"
SALES_TABLE = "raw_data.sales"


def latest_per_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per key: the first under `order`.

    Plans as a row_number window with a partial group limit before the shuffle, so
    a hot key is cut to one row per map task before it is moved.
    """
    w = Window.partitionBy(q(key)).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).where("__rank = 1").drop("__rank")


def _present(df: DataFrame, cols: list[tuple[str, str]]) -> list[Column]:
    out = []
    for name, direction in cols:
        if name in df.columns:
            out.append(q(name).desc_nulls_last() if direction == "desc" else q(name).asc_nulls_last())
    return out


def complete_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows without a null in the columns that are not sparse.

    Exact repeats stay, for loads that keep one row per key anyway.
    """
    columns = dense_columns(df, distinct=True) if columns is None else columns
    return drop_null_rows(df.select(*[q(c) for c in columns]))


def transform_users(shop_users: DataFrame, min_age: int = 18, max_age: int = 100) -> DataFrame:
    """Clean user extracts, keep adult ages, keep one row per user.

    The kept row is the latest extraction; ties go to the latest last_active, then
    the smallest email. Values are copied unchanged.
    """
    df = complete_rows(shop_users)
    if "age" in df.columns:
        df = df.where(F.col("age").between(min_age, max_age))
    order = _present(df, [("extraction_timestamp", "desc"), ("last_active", "desc"), ("email", "asc")])
    return latest_per_key(df, "user_id", order)


def transform_products(shop_products: DataFrame) -> DataFrame:
    """Clean the product catalog extract; values keep their types."""
    return clean_data(shop_products)


#: Of the versions of a sale, the greatest in these columns counts.
SALES_ORDER = ["extraction_timestamp", "total_amount", "source_file"]


def complete_sales(purchases: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Sales without nulls and negative amounts, every extraction of them."""
    df = complete_rows(purchases, columns)
    return df.where(F.col("total_amount") >= 0) if "total_amount" in df.columns else df


def latest_sales(complete: DataFrame) -> DataFrame:
    """The version of each sale that counts."""
    return latest_per_key(complete, "sale_id", _present(complete, [(c, "desc") for c in SALES_ORDER]))


def transform_sales(purchases: DataFrame) -> DataFrame:
    """Clean sales, drop negative amounts, keep the latest extraction of each sale.

    Ties on extraction time go to the larger total_amount, then the larger
    source_file. Orphan user and product ids are kept.
    """
    return latest_sales(complete_sales(purchases))


def _observed(df: DataFrame, label: str) -> tuple[DataFrame, Observation]:
    obs = Observation(f"{label}_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def run_load_job(spark: SparkSession, warehouse: Warehouse, job_name: str, source: DataFrame,
                 transform, table: str, strategy: str, runlog: RunLog,
                 keys: list[str] | None = None) -> DataFrame:
    """Extract -> transform -> load with logged row counts. Returns the loaded rows."""
    rows_in = source.count()
    runlog.add(job_name, "extract", "success", rows_in, rows_extracted=rows_in)
    try:
        out = transform(source)
    except Exception as exc:
        runlog.add(job_name, "transform", "error", error=str(exc))
        raise
    out, written = _observed(out, "load")
    loaded = out
    try:
        if strategy == "upsert":
            warehouse.upsert(out, table, keys or [])
        else:
            warehouse.load(out, table, strategy)
    except Exception as exc:
        runlog.add(job_name, "load", "error", table_name=table, operation=strategy, error=str(exc))
        raise
    rows_out = written.get["rows"]
    runlog.add(job_name, "transform", "success", rows_out, rows_in=rows_in, rows_out=rows_out)
    runlog.add(job_name, "load", "success", rows_out, table_name=table, operation=strategy,
               rows_loaded=rows_out, table=table)
    return loaded


def users_etl(spark: SparkSession, warehouse: Warehouse, shop_users: DataFrame,
              runlog: RunLog | None = None) -> DataFrame:
    """Replace the raw users table with the cleaned, one-row-per-user extract."""
    runlog = runlog or RunLog(uuid.uuid4().hex)
    run_load_job(spark, warehouse, "users_etl", shop_users, transform_users, USERS_TABLE, "replace", runlog)
    return warehouse.read(USERS_TABLE)


def products_etl(spark: SparkSession, warehouse: Warehouse, shop_products: DataFrame,
                 runlog: RunLog | None = None) -> DataFrame:
    """Append the cleaned product catalog to the raw products table; returns the appended rows."""
    runlog = runlog or RunLog(uuid.uuid4().hex)
    staged = f"{scratch_root(spark, 'products-batch')}/data"

    def transform(src: DataFrame) -> DataFrame:
        # The batch is written once, then both appended and returned from those files.
        transform_products(src).write.mode("errorifexists").parquet(staged)
        return spark.read.parquet(staged)

    return run_load_job(spark, warehouse, "products_etl", shop_products, transform,
                        PRODUCTS_TABLE, "append", runlog)


def sales_etl(spark: SparkSession, warehouse: Warehouse, purchases: DataFrame,
              runlog: RunLog | None = None) -> DataFrame:
    """Upsert the cleaned, latest-per-sale extract into the raw sales table on sale_id."""
    runlog = runlog or RunLog(uuid.uuid4().hex)
    run_load_job(spark, warehouse, "sales_etl", purchases, transform_sales, SALES_TABLE, "upsert",
                 runlog, keys=["sale_id"])
    return warehouse.read(SALES_TABLE)


def incremental_sales_load(spark: SparkSession, warehouse: Warehouse, purchases: DataFrame,
                           stop_after: int | None = None) -> DataFrame:
    """Load purchases in batches of one extraction day, oldest first.

    Sparse columns are decided once, over the whole input; the rows are then cleaned as in
    `sales_etl` and upserted day by day. A day is committed as the table's high-water mark in the
    same step as its rows, so a restart skips exactly the days that are in the table.
    `stop_after` stops after that many days, as an interrupted run would.

    A later extraction always wins over an earlier one for the same sale, so
    this ends in the same table as one upsert of everything. Exact repeats never span two
    days, since the extraction time is part of the row.
    """
    columns = dense_columns(purchases, distinct=True)
    if not warehouse.exists(SALES_TABLE):
        warehouse.create(SALES_TABLE, purchases.select(*columns).schema, primary_key=["sale_id"])
    mark = warehouse.note(SALES_TABLE, "loaded_until")
    day = F.to_date("extraction_timestamp")
    pending = purchases if mark is None else purchases.where(day > F.lit(mark).cast("date"))
    if stop_after is not None:
        days = pending.select(day.alias("day")).distinct().orderBy("day").limit(stop_after)
        pending = pending.where(day <= days.agg(F.max("day")).first()[0])
    rows = complete_sales(pending, columns)
    if not rows.isEmpty():
        order = [c for c in SALES_ORDER if c in columns]
        warehouse.upsert_in_steps(rows, SALES_TABLE, "extraction_timestamp", ["sale_id"], order, "loaded_until")
    return warehouse.read(SALES_TABLE)


# ---- runners over a folder of raw tables ---------------------------------------

def _warehouse(spark: SparkSession, root: str | None) -> Warehouse:
    return Warehouse(spark, root or scratch_root(spark, "warehouse"))


def run_users_etl(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    return users_etl(spark, _warehouse(spark, warehouse_root), read_table(spark, tables_dir, "shop_users"))


def run_products_etl(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    return products_etl(spark, _warehouse(spark, warehouse_root), read_table(spark, tables_dir, "shop_products"))


def run_sales_etl(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    return sales_etl(spark, _warehouse(spark, warehouse_root), read_table(spark, tables_dir, "purchases"))


def run_incremental_sales_load(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """All purchases in daily batches."""
    return incremental_sales_load(spark, _warehouse(spark, warehouse_root), read_table(spark, tables_dir, "purchases"))


# ---- product change batches ----------------------------------------------------

CHANGE_COLUMNS = ["name", "category", "price", "brand", "updated_date"]


def latest_changes(product_updates: DataFrame):
    """The winning change per product: greatest change_ts, ties to the greatest change_id.

    Copies of a change_id count once; changes with a null product_id are returned
    apart as quarantine. `max_by` is a streaming aggregate with map-side partials,
    so a product with very many changes is combined before the shuffle.
    """
    once = product_updates.dropDuplicates(["change_id"])
    quarantine = once.where(F.col("product_id").isNull())
    keyed = once.where(F.col("product_id").isNotNull())
    latest = keyed.groupBy("product_id").agg(
        F.max_by(F.struct(*CHANGE_COLUMNS), F.struct("change_ts", "change_id")).alias("c"))
    return latest.select("product_id", *[F.col(f"c.{c}").alias(c) for c in CHANGE_COLUMNS]), quarantine


def product_change_upsert(spark: SparkSession, warehouse: Warehouse, product_updates: DataFrame,
                          table: str = PRODUCTS_TABLE,
                          quarantine_table: str = "raw_data.product_change_rejects") -> DataFrame:
    """Merge a change batch into the product table: new products inserted, changed
    columns overwritten by the latest change (nulls included), others kept."""
    changes, quarantine = latest_changes(product_updates)
    warehouse.append(quarantine, quarantine_table)
    warehouse.upsert(changes, table, ["product_id"], update_columns=CHANGE_COLUMNS)
    return warehouse.read(table)


def run_product_change_upsert(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    wh = _warehouse(spark, warehouse_root)
    wh.replace(read_table(spark, tables_dir, "shop_products"), PRODUCTS_TABLE, primary_key=["product_id"])
    return product_change_upsert(spark, wh, read_table(spark, tables_dir, "product_updates"))


# ---- reference SQL -------------------------------------------------------------

USERS_ETL_SQL = "WITH" + LOADED_USERS + " SELECT * FROM users"

PRODUCTS_ETL_SQL = "WITH" + LOADED_PRODUCTS + " SELECT * FROM products"

SALES_ETL_SQL = "WITH" + LOADED_SALES + " SELECT * FROM sales"
