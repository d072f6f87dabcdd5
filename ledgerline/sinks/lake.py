"""Lake folders: headed CSV, JSON lines and Parquet part files, and dated snapshots."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.files import CSV_OPTIONS

CSV_WRITE_OPTIONS = {
    "header": "true", "escape": '"', "quote": '"', "nullValue": "", "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headed CSV: fields with commas, quotes or line breaks quoted, quotes doubled, spaces kept."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read headed CSV written by write_csv back with a known schema; empty fields are null."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("header", "true")
            .option("nullValue", "").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path))


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """JSON lines with every column present, nulls written as null."""
    df.write.mode(mode).option("ignoreNullFields", "false").option("dateFormat", "yyyy-MM-dd").json(path)


def read_json(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def write_lake(df: DataFrame, path: str, file_format: str = "csv", mode: str = "errorifexists") -> None:
    """Write a table to a lake folder as csv, json or parquet; any other format is an error."""
    fmt = file_format.lower()
    writers = {"csv": write_csv, "json": write_json, "parquet": write_parquet}
    if fmt not in writers:
        raise ValueError(f"unsupported file format {file_format!r}; use csv, json or parquet")
    writers[fmt](df, path, mode)


def backup_path(table_name: str, at: _dt.datetime) -> str:
    """backups/<table>/YYYY/MM/DD/<table>_YYYYMMDD_HHMMSS.csv"""
    return f"backups/{table_name}/{at:%Y/%m/%d}/{table_name}_{at:%Y%m%d_%H%M%S}.csv"


def dated_backup(df: DataFrame, lake_root: str, table_name: str, at: _dt.datetime | None = None) -> tuple[str, int]:
    """Snapshot a table as headed CSV under a dated path; returns (relative path, rows written).

    The row count comes from an observation on the write itself.
    """
    at = at or _dt.datetime.now().replace(tzinfo=None)
    rel = backup_path(table_name, at)
    obs = Observation(f"backup_{table_name}")
    write_csv(df.observe(obs, F.count(F.lit(1)).alias("rows")), f"{lake_root.rstrip('/')}/{rel}")
    return rel, int(obs.get["rows"])
