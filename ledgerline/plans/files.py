"""Jobs over landed files: header standardisation, CSV loads, profiles, inventories,
lake reads and age-based archiving.

Folder-based jobs take the root of a folder tree; files found there are reported
with their paths below the root.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import logging
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ledgerline.functions.columns import ntz_lit
from ledgerline.operators.clean import clean_data
from ledgerline.runtime import now_ntz, ship_package, stage
from ledgerline.sinks.warehouse import Warehouse
from ledgerline.sources import files as landed
from ledgerline.sources.tables import read_table

log = logging.getLogger("ledgerline.files")

SALES_TEXT_COLUMNS = ["sale_id", "user_id", "product_id", "quantity", "unit_price", "total_amount",
                      "sale_date", "store_location", "payment_method"]

SALES_JSON_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SALES_TEXT_COLUMNS])


def header_standardize(landed_files: DataFrame) -> DataFrame:
    """One row per header field of each CSV file: position, header, snake-case name, collision flag."""
    csv = landed_files.where((F.col("file_format") == "csv") & (F.col("content") != ""))
    first = F.substring_index(F.col("content"), "\n", 1)
    fields = csv.select("file_id", F.posexplode(landed.header_fields(first)).alias("pos", "header"))
    named = fields.select("file_id", (F.col("pos") + 1).cast("int").alias("position"), "header",
                          landed.snake_case_column(F.col("header")).alias("column_name"))
    same = Window.partitionBy("file_id", "column_name")
    return named.withColumn("collides", F.count(F.lit(1)).over(same) > 1)


def typed_sales(rows: DataFrame) -> DataFrame:
    """Sales text columns cast to the warehouse types; a failed cast is null."""
    return rows.select(
        "sale_id", "user_id", "product_id",
        F.col("quantity").try_cast("int").alias("quantity"),
        F.col("unit_price").try_cast("decimal(10,2)").alias("unit_price"),
        F.col("total_amount").try_cast("decimal(10,2)").alias("total_amount"),
        F.col("sale_date").try_cast("date").alias("sale_date"),
        "store_location", "payment_method", *[c for c in rows.columns if c in ("source_file",)],
    )


def csv_etl_job(spark: SparkSession, warehouse: Warehouse, root: str,
                table: str = "raw_data.sales", run_ts: _dt.datetime | None = None):
    """Read every sales CSV below a folder, align headers by name, clean and append.

    Returns (appended rows, file report). Files that are empty, header-only or
    cut short are listed in the report with their status.
    """
    run_ts = run_ts or now_ntz()
    rows, report = landed.read_csv_groups(spark, root, SALES_TEXT_COLUMNS)
    typed = typed_sales(rows).withColumn("extraction_timestamp", ntz_lit(run_ts))
    cleaned = clean_data(typed)
    if "total_amount" in cleaned.columns:
        cleaned = cleaned.where(F.col("total_amount") >= 0)
    batch = stage(cleaned, spark, "csv-batch")
    warehouse.append(batch, table)
    bad = report.where(F.col("status") != "ok").select(
        landed.relative_path(F.col("decoded"), root).alias("path"), "status")
    for r in bad.collect():
        log.warning("file %s: %s", r["path"], r["status"])
    return batch, bad


def lake_sales_json(spark: SparkSession, root: str, file_format: str = "JSON") -> DataFrame:
    """The sales JSON-lines files below a folder, every key as text exactly as written."""
    return landed.lake_read(spark, root, file_format, schema=SALES_JSON_SCHEMA, pathGlobFilter="*.jsonl")


ARCHIVE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("new_path", T.StringType()),
    T.StructField("copied", T.BooleanType()),
    T.StructField("error", T.StringType()),
])


def _copy_verified(root: str, live_prefix: str, archive_prefix: str):
    """Per task: copy each file's bytes to its archive path and check size and md5."""
    import os

    def run(batches):
        for pdf in batches:
            out = []
            for path in pdf["path"]:
                new = archive_prefix + path[len(live_prefix):]
                src, dst = root + path, root + new
                try:
                    with open(src, "rb") as fh:
                        data = fh.read()
                    os.makedirs(os.path.dirname(dst), exist_ok=True)
                    with open(dst, "wb") as fh:
                        fh.write(data)
                    with open(dst, "rb") as fh:
                        copy = fh.read()
                    ok = len(copy) == len(data) and hashlib.md5(copy).digest() == hashlib.md5(data).digest()
                    st = os.stat(src)
                    os.utime(dst, ns=(st.st_atime_ns, st.st_mtime_ns))
                    out.append((path, new, ok, None if ok else "copy differs"))
                except OSError as exc:
                    out.append((path, new, False, str(exc)))
            yield pd.DataFrame(out, columns=ARCHIVE_SCHEMA.fieldNames())

    return run


def archive_old_files(spark: SparkSession, root: str, files: DataFrame, now: _dt.datetime,
                      days_old: int = 30, live_prefix: str = "/lake/raw/", archive_prefix: str = "/lake/archive/",
                      remove_original: Callable[[str], None] | None = None) -> DataFrame:
    """Copy files older than `days_old` from the live prefix to the archive prefix.

    `files` has file_id, path (below `root`) and modified_at. Copies run on the
    executors and are checked by size and md5; only a verified copy's original is
    handed to `remove_original`, the caller's deletion hook for files it owns.
    Returns file_id, path, archived, new_path and the copy error if any.
    """
    ship_package(spark)
    cutoff = now - _dt.timedelta(days=days_old)
    local_root = root[len("file:"):] if root.startswith("file:") else root
    old = (F.col("modified_at") < ntz_lit(cutoff)) & F.col("path").startswith(live_prefix)
    marked = files.select("file_id", "path", old.alias("old"))
    copies = (marked.where("old").select("path")
              .mapInPandas(_copy_verified(local_root.rstrip("/"), live_prefix, archive_prefix), ARCHIVE_SCHEMA))
    done = marked.join(copies, "path", "left").select(
        "file_id", "path",
        (F.col("old") & F.coalesce(F.col("copied"), F.lit(False))).alias("archived"),
        F.when(F.col("old") & F.coalesce(F.col("copied"), F.lit(False)), F.col("new_path"))
        .otherwise(F.col("path")).alias("new_path"),
        "error",
    )
    # the copies run exactly once, while the result is written
    result = stage(done, spark, "archive")
    if remove_original is not None:
        prefix = local_root.rstrip("/")

        def remove(rows):
            for r in rows:
                remove_original(prefix + r["path"])

        result.where("archived").select("path").foreachPartition(remove)
    for r in result.where(F.col("error").isNotNull()).collect():
        log.warning("archive of %s failed: %s", r["path"], r["error"])
    return result


def run_header_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return header_standardize(read_table(spark, tables_dir, "landed_files"))
