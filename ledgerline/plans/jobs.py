"""Multi-job runs and the daily warehouse refresh."""

from __future__ import annotations

import datetime as _dt
import json
import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import ntz_lit
from ledgerline.plans import etl
from ledgerline.plans.checks import QualityGateError, quality_gate
from ledgerline.plans.etl import _warehouse
from ledgerline.plans.marts import mart_refresh
from ledgerline.plans.runlog import RunLog
from ledgerline.sinks.tables import warehouse_init
from ledgerline.sinks.warehouse import Warehouse
from ledgerline.sources.tables import read_table

log = logging.getLogger("ledgerline.jobs")

JOB_LOG_TABLE = "analytics.etl_job_logs"
JOB_LOG_DDL = ("job_name string, job_type string, start_time timestamp_ntz, end_time timestamp_ntz, "
               "status string, records_processed bigint, records_loaded bigint, error_message string, "
               "metadata string")


def multi_job_run(spark: SparkSession, warehouse: Warehouse, jobs, run_name: str = "full_pipeline"):
    """Run jobs in order, stop at the first failure, and append one job-log row.

    `jobs` is a list of (name, callable(runlog)). Returns (log row, {job: success}).
    """
    if not jobs:
        raise ValueError("a run needs at least one job")
    runlog = RunLog(uuid.uuid4().hex)
    start = _dt.datetime.now().replace(tzinfo=None)
    t0 = time.monotonic()
    results: dict[str, bool] = {}
    error = None
    for name, job in jobs:
        try:
            job(runlog)
            results[name] = True
        except Exception as exc:
            results[name] = False
            error = f"{name}: {exc}"
            log.error("job %s failed: %s", name, exc)
            break
    end = _dt.datetime.now().replace(tzinfo=None)
    ok = sum(results.values())
    status = "success" if ok == len(jobs) else ("partial_success" if ok else "failed")
    processed = sum(r[7] or 0 for r in runlog.records if r[2] == "extract" and r[3] == "success")
    metadata = json.dumps({"jobs": results, "total_steps": len(runlog.records),
                           "duration_seconds": round(time.monotonic() - t0, 3), "run_id": runlog.run_id})
    row = spark.createDataFrame(
        [(run_name, "full_pipeline", start, end, status, processed, runlog.rows_loaded(), error, metadata)],
        JOB_LOG_DDL)
    warehouse.append(row.withColumn("created_at", ntz_lit(end)), JOB_LOG_TABLE)
    return row, results


def load_jobs(spark: SparkSession, warehouse: Warehouse, tables_dir: str, upsert_products: bool = False):
    """The users, products and sales load jobs over a folder of raw tables."""
    users = read_table(spark, tables_dir, "shop_users")
    products = read_table(spark, tables_dir, "shop_products")
    sales = read_table(spark, tables_dir, "purchases")

    def products_job(runlog):
        if upsert_products:
            etl.run_load_job(spark, warehouse, "products_etl", products, etl.transform_products,
                             etl.PRODUCTS_TABLE, "upsert", runlog, keys=["product_id"])
        else:
            etl.products_etl(spark, warehouse, products, runlog)

    return [
        ("users_etl", lambda runlog: etl.users_etl(spark, warehouse, users, runlog)),
        ("products_etl", products_job),
        ("sales_etl", lambda runlog: etl.sales_etl(spark, warehouse, sales, runlog)),
    ]


STEP_TABLE = "analytics.refresh_steps"


def warehouse_refresh(spark: SparkSession, warehouse: Warehouse, tables_dir: str,
                      as_of=_dt.date(2025, 1, 1), run_id: str | None = None) -> DataFrame:
    """Create tables, load users, products and sales, refresh the marts, run the gate.

    Each finished step is saved under `run_id`. Running the same id again after a stop continues
    with the first step that is not finished. A step that fails raises, and so does the gate.
    Products and sales are upserted, so a daily rerun does not repeat keys. Returns one row per
    step with its status.
    """
    run_id = run_id or uuid.uuid4().hex
    schema = "run_id string, step string, status string, details string"
    saved = lambda: warehouse.read(STEP_TABLE).where(F.col("run_id") == run_id)
    save = lambda *row: warehouse.append(spark.createDataFrame([(run_id, *row)], schema), STEP_TABLE)
    done = {r["step"] for r in saved().where("status = 'success'").collect()} if warehouse.exists(STEP_TABLE) else set()

    def step(name, work):
        def run(*args):
            if name not in done:
                found = work(*args)
                save(name, "success", found if isinstance(found, str) else None)
        return run

    def marts():
        tables = [warehouse.read(t) for t in (etl.USERS_TABLE, etl.PRODUCTS_TABLE, etl.SALES_TABLE)]
        return json.dumps({r["mart"]: r["rows_after"] for r in mart_refresh(spark, warehouse, *tables, as_of).collect()})

    def gate():
        try:
            quality_gate(warehouse, *[warehouse.read(t) for t in (etl.USERS_TABLE, etl.PRODUCTS_TABLE, etl.SALES_TABLE)])
        except QualityGateError as exc:
            save("quality_gate", "failed", str(exc))
            raise

    step("warehouse_init", lambda: warehouse_init(spark, warehouse))()
    jobs = load_jobs(spark, warehouse, tables_dir, upsert_products=True)
    pending = [(name, step(name, job)) for name, job in jobs if name not in done]
    if pending:
        row, results = multi_job_run(spark, warehouse, pending, "warehouse_refresh")
        if not all(results.values()):
            raise RuntimeError(f"warehouse refresh stopped: {row.first()['error_message']}")
    step("mart_refresh", marts)()
    step("quality_gate", gate)()
    return saved().drop("run_id")


def run_multi_job_run(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    wh = _warehouse(spark, warehouse_root)
    row, _results = multi_job_run(spark, wh, load_jobs(spark, wh, tables_dir), "daily_load")
    return row


def run_warehouse_refresh(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """The steps of one refresh. Data that fails the quality gate is reported as its failed step."""
    wh = _warehouse(spark, warehouse_root)
    try:
        return warehouse_refresh(spark, wh, tables_dir)
    except QualityGateError as exc:
        log.error("%s", exc)
        return wh.read(STEP_TABLE).drop("run_id")
