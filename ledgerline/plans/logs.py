"""Summaries of the job runner's step log, and the shape audit of a transform chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.clean import cast_types, clean_data, standardize_columns
from ledgerline.sources.tables import read_table


def load_summary(step_log: DataFrame) -> DataFrame:
    """Per run: successful loads, rows loaded, distinct tables and operations loaded."""
    log = step_log.dropDuplicates(["entry_id"])
    is_load = (F.col("step") == "load") & (F.col("status") == "success")
    return (log.groupBy("run_id")
            .agg(F.count_if(is_load).alias("total_loads"),
                 F.coalesce(F.sum(F.when(is_load, F.col("rows_count"))), F.lit(0)).cast("bigint")
                 .alias("total_rows_loaded"),
                 F.sort_array(F.collect_set(F.when(is_load, F.col("table_name")))).alias("tables_loaded"),
                 F.sort_array(F.collect_set(F.when(is_load, F.col("operation")))).alias("operations")))


def run_summary(step_log: DataFrame) -> DataFrame:
    """Per run: steps, successes, errors, and the log times of its first and last entries."""
    log = step_log.dropDuplicates(["entry_id"])
    return (log.groupBy("run_id")
            .agg(F.min_by("pipeline_name", "entry_id").alias("pipeline_name"),
                 F.count(F.lit(1)).alias("total_steps"),
                 F.count_if(F.col("status") == "success").alias("successful_steps"),
                 F.count_if(F.col("status") == "error").alias("failed_steps"),
                 F.min_by("logged_at", "entry_id").alias("start_time"),
                 F.max_by("logged_at", "entry_id").alias("end_time")))


PRODUCT_STEPS = (
    ("clean_data", lambda df: clean_data(df)),
    ("standardize_columns", lambda df: standardize_columns(df)),
    ("convert_data_types", lambda df: cast_types(df, {"created_date": "datetime", "updated_date": "datetime"})),
)


def transform_audit(df: DataFrame, steps=PRODUCT_STEPS):
    """Run transform steps in order, recording rows and columns before and after each.

    Row counts come from observations on the step outputs, taken as the chain's
    single final action runs; returns (audit rows, summary row, output frame).
    """
    spark = df.sparkSession
    observations = []
    current = df
    in_obs = Observation("audit_in")
    current = current.observe(in_obs, F.count(F.lit(1)).alias("rows"))
    shapes = []
    for name, fn in steps:
        cols_in = len(current.columns)
        current = fn(current)
        obs = Observation(f"audit_{name}")
        current = current.observe(obs, F.count(F.lit(1)).alias("rows"))
        observations.append(obs)
        shapes.append((name, cols_in, len(current.columns)))
    current.write.format("noop").mode("overwrite").save()
    rows_in = in_obs.get["rows"]
    audit = []
    for i, ((name, cols_in, cols_out), obs) in enumerate(zip(shapes, observations)):
        rows_out = obs.get["rows"]
        audit.append((i + 1, name, rows_in, cols_in, rows_out, cols_out))
        rows_in = rows_out
    audit_df = spark.createDataFrame(
        audit, "step_no int, step string, rows_in bigint, cols_in int, rows_out bigint, cols_out int")
    summary = spark.createDataFrame(
        [(len(audit), f"{audit[0][2]}x{audit[0][3]}", f"{audit[-1][4]}x{audit[-1][5]}",
          sum(a[2] for a in audit), sum(a[4] for a in audit))],
        "steps int, first_shape string, last_shape string, total_rows_in bigint, total_rows_out bigint")
    return audit_df, summary, current


def run_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_summary(read_table(spark, tables_dir, "step_log"))


def run_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_summary(read_table(spark, tables_dir, "step_log"))


def run_transform_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    audit, _summary, _out = transform_audit(read_table(spark, tables_dir, "shop_products"))
    return audit


# ---- reference SQL -------------------------------------------------------------

RUN_SUMMARY_SQL = """
WITH log AS (SELECT DISTINCT * FROM step_log)
SELECT run_id, arg_min(pipeline_name, entry_id) AS pipeline_name, count(*) AS total_steps,
       count(*) FILTER (WHERE status = 'success') AS successful_steps,
       count(*) FILTER (WHERE status = 'error') AS failed_steps,
       arg_min(logged_at, entry_id) AS start_time, arg_max(logged_at, entry_id) AS end_time
FROM log GROUP BY run_id"""

LOAD_SUMMARY_SQL = """
WITH log AS (SELECT DISTINCT * FROM step_log),
loads AS (SELECT * FROM log WHERE step = 'load' AND status = 'success')
SELECT r.run_id, count(l.entry_id) AS total_loads, CAST(coalesce(sum(l.rows_count), 0) AS BIGINT) AS total_rows_loaded,
       list_sort(list_distinct(list(l.table_name))) AS tables_loaded,
       list_sort(list_distinct(list(l.operation))) AS operations
FROM (SELECT DISTINCT run_id FROM log) r LEFT JOIN loads l ON r.run_id = l.run_id GROUP BY r.run_id"""
