"""SQL over registered tables, and table profiles from the session catalog."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("ledgerline.catalog")

PROFILE_DDL = ("table_name string, ordinal int, column_name string, data_type string, "
               "column_count int, row_count bigint")


def sql_query(spark: SparkSession, query: str, params: Mapping | None = None) -> DataFrame:
    """Run SQL with `:name` parameters bound as values, never spliced into the text."""
    return spark.sql(query, args=dict(params or {}))


def table_profile(spark: SparkSession, table_name: str, sample_rows: int = 5):
    """Describe a catalog table: one row per column plus counts, and a few sample rows.

    Returns (profile, sample, error). An absent table gives an empty profile, no
    sample and an error record naming it.
    """
    if not spark.catalog.tableExists(table_name):
        log.error("table %s does not exist", table_name)
        error = {"table_name": table_name, "error": f"table {table_name} does not exist"}
        return spark.createDataFrame([], PROFILE_DDL), None, error
    table = spark.table(table_name)
    fields = table.schema.fields
    row_count = table.count()
    rows = [(table_name, i + 1, f.name, f.dataType.simpleString(), len(fields), row_count)
            for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, PROFILE_DDL), table.limit(sample_rows), None
