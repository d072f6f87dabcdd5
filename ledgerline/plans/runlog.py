"""Step records of a job run: what each extract, transform and load step did."""

from __future__ import annotations

import datetime as _dt
import json
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger("ledgerline.jobs")

STEP_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("step", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("operation", T.StringType()),
    T.StructField("rows_count", T.LongType()),
    T.StructField("details", T.StringType()),
])


@dataclass
class RunLog:
    run_id: str
    records: list[tuple] = field(default_factory=list)

    def add(self, job_name: str, step: str, status: str, rows: int | None = None,
            table_name: str | None = None, operation: str | None = None, **details) -> None:
        at = _dt.datetime.now().replace(tzinfo=None)
        self.records.append((self.run_id, job_name, step, status, at, table_name, operation,
                             None if rows is None else int(rows), json.dumps(details, default=str)))
        log.info("%s %s %s rows=%s %s", job_name, step, status, rows, details)

    def to_df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.records, STEP_SCHEMA)

    def rows_loaded(self) -> int:
        return sum(r[7] or 0 for r in self.records if r[2] == "load" and r[3] == "success")
