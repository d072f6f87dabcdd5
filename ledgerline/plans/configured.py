"""Load jobs driven by one configuration, which account for every source they read.

A job reads CSV files below a folder, or the record lists of recorded API responses, adds lineage, runs
the configured transform chain and loads a table. The settings of a job:

    csv or api   folder below the root, or the end of the endpoint's address
    table, load  target table, and append or replace
    rename       standardised column names that get another name on reading
    transform    settings of `transform_data`: type_mapping, filters, features, ...
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import ntz_lit
from ledgerline.operators.clean import q
from ledgerline.plans.api import ORDER_SCHEMA
from ledgerline.plans.runlog import RunLog
from ledgerline.plans.transform_chain import transform_data
from ledgerline.runtime import now_ntz, path_exists
from ledgerline.sinks.warehouse import Warehouse
from ledgerline.sources.csv_records import cell_counts, column_type, csv_records
from ledgerline.sources.files import snake_case_column
from ledgerline.sources.payloads import json_records, once_per_response

SHOP_JOBS = {
    "users_etl": {
        "csv": "/lake/raw/users", "table": "raw_data.users", "load": "replace",
        "rename": {"userid": "user_id", "e_mail": "email", "registrationdate": "registration_date", "lastactive": "last_active"},
        "transform": {"type_mapping": {"registration_date": "datetime", "last_active": "datetime"}, "filters": {"age": {"min": 18, "max": 100}}}},
    "products_etl": {
        "csv": "/lake/raw/products", "table": "raw_data.products", "load": "append",
        "transform": {"type_mapping": {"created_date": "datetime", "updated_date": "datetime"}}},
    "sales_etl": {
        "csv": "/lake/raw/sales", "table": "raw_data.sales", "load": "append",
        "transform": {"type_mapping": {"sale_date": "datetime"}, "filters": {"total_amount": {"min": 0}}}},
    "api_orders_etl": {
        "api": "/v2/orders", "table": "raw_data.api_orders", "load": "append", "transform": {"type_mapping": {"placed_at": "datetime"}}},
}

LINEAGE = ["source", "extraction_timestamp"]


def csv_rows(spark: SparkSession, folder: str, rename: Mapping[str, str]) -> tuple[DataFrame, DataFrame]:
    """(sources, rows) of the CSV files below a folder, aligned by standardised name.

    Types are inferred from all cells of a column over all files, so no cell is lost to its
    type. Of fields that get one name in a file, the first counts. `sources` has
    a row per file: source (its base name), rows and status.
    """
    headers, records = csv_records(spark, folder)
    def column_name(field):
        name = snake_case_column(field)
        return F.coalesce(*[F.when(name == old, new) for old, new in rename.items()], name)

    renamed = F.transform("header", column_name)
    base = F.element_at(F.split("path", "/"), -1).alias("source")
    named = records.select(base, "path", renamed.alias("names"), "cells", "short")
    # A pair of name and cell for each field, later fields of the same name left out.
    pairs = F.filter(F.arrays_zip("names", "cells"), lambda pair, i: F.array_position("names", pair["names"]) == i + 1)
    types = named.select(F.explode(pairs).alias("p")).groupBy("p.names").agg(*cell_counts(F.col("p.cells"))).select("names", column_type().alias("type"))
    order = headers.select(F.posexplode(renamed).alias("at", "names")).groupBy("names").agg(F.min("at").alias("at"))
    columns = order.join(types, "names").orderBy("at", "names").collect()  # a row per column name
    cell = lambda name: F.get("cells", F.array_position("names", name).cast("int") - 1)
    rows = named.select("source", *[cell(c["names"]).try_cast(c["type"]).alias(c["names"]) for c in columns])
    read = records.groupBy("path").agg(F.count("*").alias("rows"), F.max("short").alias("short"))
    status = (F.when(F.size("header") == 0, "empty").when(F.col("rows").isNull(), "header_only").when(F.col("short"), "cut_short").otherwise("ok"))
    return headers.join(read, "path", "left").select(base, F.coalesce("rows", F.lit(0)).alias("rows"), status.alias("status")), rows


def api_rows(warehouse: Warehouse, responses: DataFrame, endpoint: str) -> tuple[DataFrame, DataFrame]:
    """(sources, rows) of the record lists of an endpoint; other bodies go to a quarantine table."""
    found = once_per_response(responses).where(F.col("endpoint").endswith(endpoint) & (F.col("status") == 200))
    records, quarantine = json_records(found, ORDER_SCHEMA, keep=("response_id", "endpoint"))
    warehouse.append(quarantine, "raw_data.api_list_rejects")
    rows = records.drop("response_id", "position").withColumnRenamed("endpoint", "source")
    read = rows.groupBy("source").agg(F.count("*").alias("rows"))
    every = found.select(F.col("endpoint").alias("source")).distinct()
    return every.join(read, "source", "left").select("source", F.coalesce("rows", F.lit(0)).alias("rows"), F.lit("ok").alias("status")), rows


def configured_run(spark: SparkSession, warehouse: Warehouse, root: str, responses: DataFrame, jobs: Mapping[str, dict] = SHOP_JOBS,
                   run_ts: _dt.datetime | None = None) -> DataFrame:
    """Run the jobs in order; one row per job and source with rows_extracted and rows_loaded.

    Sources without rows are listed too; a job whose folder does not exist leaves its table alone. Files that are empty, hold only a header or are cut short go to
    `analytics.source_problems`, the steps of the run to `analytics.job_steps`.
    """
    run_ts, runlog = run_ts or now_ntz(), RunLog(uuid.uuid4().hex)
    for name, job in jobs.items():
        if "csv" in job and not path_exists(spark, root.rstrip("/") + job["csv"]):
            runlog.add(name, "extract", "success", 0, note="no such folder")
            continue
        if "csv" in job:
            sources, rows = csv_rows(spark, root.rstrip("/") + job["csv"], job.get("rename", {}))
        else:
            sources, rows = api_rows(warehouse, responses, job["api"])
        data = [q(c) for c in rows.columns if c not in LINEAGE]
        out = transform_data(rows.select(*data, "source", ntz_lit(run_ts).alias("extraction_timestamp")), job.get("transform"))
        warehouse.load(out, job["table"], job["load"])
        loaded = warehouse.read(job["table"]).where(F.col("extraction_timestamp") == ntz_lit(run_ts)).groupBy("source").agg(F.count("*").alias("loaded"))
        sources = sources.groupBy("source").agg(F.sum("rows").alias("rows_extracted"), F.max(F.when(F.col("status") != "ok", F.col("status"))).alias("problem"))
        report = sources.join(loaded, "source", "left").select(
            F.lit(name).alias("job"), "source", "rows_extracted", F.coalesce("loaded", F.lit(0)).alias("rows_loaded"), "problem")
        warehouse.append(report, f"analytics.run_{runlog.run_id}")
        read, kept = warehouse.read(f"analytics.run_{runlog.run_id}").where(F.col("job") == name).agg(F.sum("rows_extracted"), F.sum("rows_loaded")).first()
        runlog.add(name, "extract", "success", read or 0)
        runlog.add(name, "transform", "success", kept or 0)
        runlog.add(name, "load", "success", kept or 0, job["table"], job["load"])
    warehouse.append(runlog.to_df(spark), "analytics.job_steps")
    if not warehouse.exists(f"analytics.run_{runlog.run_id}"):
        return spark.createDataFrame([], "job string, source string, rows_extracted bigint, rows_loaded bigint")
    accounts = warehouse.read(f"analytics.run_{runlog.run_id}")
    warehouse.append(accounts.where("problem is not null").select(F.lit(runlog.run_id).alias("run_id"), "job", "source", "problem"), "analytics.source_problems")
    return accounts.drop("problem")
