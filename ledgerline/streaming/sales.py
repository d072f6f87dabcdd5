"""Stream purchases into the raw sales table, keeping daily revenue current.

Each micro-batch is cleaned, cut to the best version per sale, and upserted with a
precedence rule (later extraction, then larger amount, then larger source file),
so the table converges to the batch load's result for any batch sizes and after
any restart: a replayed batch changes nothing. Daily figures are recomputed for
the days a batch touched, the new versions' days and the replaced versions' days,
so a late sale, however late, updates its day. No watermark drops rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.clean import drop_null_rows
from ledgerline.plans.etl import SALES_TABLE, latest_per_key
from ledgerline.sinks.warehouse import Warehouse

PURCHASES_SCHEMA = (
    "sale_id string, user_id string, product_id string, quantity int, unit_price decimal(10,2), "
    "total_amount decimal(10,2), sale_date date, store_location string, payment_method string, "
    "source_file string, extraction_timestamp timestamp_ntz")

PRECEDENCE = ["extraction_timestamp", "total_amount", "source_file"]
DAILY_TABLE = "processed_data.daily_revenue_live"


def clean_batch(df: DataFrame) -> DataFrame:
    """Rows with any null dropped, non-negative amounts, best version per sale (so exact repeats once)."""
    cleaned = drop_null_rows(df).where(F.col("total_amount") >= 0)
    order = [F.col(c).desc_nulls_last() for c in PRECEDENCE]
    return latest_per_key(cleaned, "sale_id", order)


def _apply_batch(warehouse: Warehouse, table: str, daily_table: str | None):
    def apply(batch: DataFrame, batch_id: int) -> None:
        best = clean_batch(batch)
        touched = None
        if daily_table is not None and warehouse.exists(table):
            stored = warehouse.read(table).select("sale_id", F.col("sale_date").alias("old_date"))
            touched = (best.select("sale_id", "sale_date").join(stored, "sale_id", "left")
                       .select(F.explode(F.array("sale_date", "old_date")).alias("d"))
                       .where(F.col("d").isNotNull()).distinct())
            days = [r["d"] for r in touched.collect()]
        elif daily_table is not None:
            days = [r["sale_date"] for r in best.select("sale_date").distinct().collect()]
        if not warehouse.exists(table):
            warehouse.create(table, T.StructType.fromDDL(PURCHASES_SCHEMA), primary_key=["sale_id"])
        if daily_table is None:
            # No figure reads the table between batches, so its stored sales stay where they are.
            warehouse.add_versions(best, table, ["sale_id"], PRECEDENCE)
            return
        if days:
            # Once the sales are replaced, their old dates are gone; a replay of the batch reads them here.
            noted = f"{daily_table}_touched"
            warehouse.append(warehouse.spark.createDataFrame([(batch_id, d) for d in days], "batch_id bigint, date date"), noted)
            days = [r["date"] for r in warehouse.read(noted).where(F.col("batch_id") == batch_id).select("date").distinct().collect()]
        warehouse.upsert(best, table, ["sale_id"], precedence=PRECEDENCE)
        if days:
            sales = warehouse.read(table)
            fresh = (sales.where(F.col("sale_date").isin(days))
                     .groupBy(F.col("sale_date").alias("date"))
                     .agg(F.count(F.lit(1)).alias("total_sales"),
                          F.sum("total_amount").cast("decimal(20,2)").alias("total_revenue")))
            gone = (warehouse.spark.createDataFrame([(d,) for d in days], "date date")
                    .join(fresh, "date", "left_anti")
                    .select("date", F.lit(0).cast("bigint").alias("total_sales"),
                            F.lit(0).cast("decimal(20,2)").alias("total_revenue")))
            warehouse.upsert(fresh.unionByName(gone), daily_table, ["date"])

    return apply


def stream_sales(spark: SparkSession, warehouse: Warehouse, source_dir: str, checkpoint: str,
                 table: str = SALES_TABLE, daily_table: str | None = DAILY_TABLE,
                 max_files_per_trigger: int = 1, max_batches: int | None = None):
    """Run the ingest over every file now in `source_dir`, restartable from `checkpoint`.

    Files are taken oldest first, `max_files_per_trigger` per micro-batch.
    `max_batches` stops after that many batches, as an interrupted run would.
    """
    stream = (spark.readStream.schema(PURCHASES_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))
    handler = _apply_batch(warehouse, table, daily_table)
    seen = {"n": 0}

    def counted(batch, batch_id):
        if max_batches is not None and seen["n"] >= max_batches:
            raise _Stop()
        handler(batch, batch_id)
        seen["n"] += 1

    query = (stream.writeStream.foreachBatch(counted).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    except Exception as exc:
        if max_batches is None or "_Stop" not in str(exc):
            raise
    if warehouse.exists(table):
        warehouse.settle(table)
    return query


class _Stop(Exception):
    pass


def daily_revenue_view(warehouse: Warehouse, daily_table: str = DAILY_TABLE) -> DataFrame:
    return warehouse.read(daily_table).where(F.col("total_sales") > 0)
