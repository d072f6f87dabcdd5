"""Data-quality checks: rule validation, key uniqueness, foreign keys, type bounds and
not-null conformance. Each check is one aggregation per table, reported as rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.clean import q
from ledgerline.operators.filters import in_list

REPORT_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("check", T.StringType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("failed_count", T.LongType()),
    T.StructField("null_percentage", T.DoubleType()),
    T.StructField("range_lo", T.DoubleType()),
    T.StructField("range_hi", T.DoubleType()),
    T.StructField("invalid_values", T.ArrayType(T.StringType())),
])


def validate_data(df: DataFrame, validation_rules: Mapping[str, Mapping]) -> tuple[DataFrame, DataFrame]:
    """Run not-null, range and allowed-value rules; return the data unchanged and a report.

    Nulls and ranges are measured in one aggregation, allowed values of all columns in a group-by, so that
    repeated offenders are counted before they are listed. A range check lets nulls pass; an
    allowed-values check fails nulls unless null is listed, and lists the distinct
    offenders sorted by code point with a null last when nulls offend.
    """
    spark = df.sparkSession
    aggs = [F.count(F.lit(1)).alias("n")]
    plan, offenders = [], []
    for i, (col, rules) in enumerate(validation_rules.items()):
        if col not in df.columns:
            continue
        c = q(col)
        if rules.get("not_null"):
            aggs.append(F.count_if(c.isNull()).alias(f"nn{i}"))
            plan.append((col, "null_check", i, None))
        if "range" in rules:
            lo, hi = rules["range"]
            aggs.append(F.count_if(c.isNotNull() & ~c.between(lo, hi)).alias(f"rg{i}"))
            plan.append((col, "range_check", i, (lo, hi)))
        if "allowed_values" in rules:
            allowed = list(rules["allowed_values"])
            bad = ~F.coalesce(in_list(c, allowed), F.lit(False))
            offenders.append(F.when(bad, F.struct(F.lit(i).alias("rule"), c.cast("string").alias("value"))))
            plan.append((col, "allowed_values_check", i, allowed))
    row = df.agg(*aggs).first()
    n = row["n"]
    listed = {}
    if offenders:
        counted = df.select(F.explode(F.array_compact(F.array(*offenders))).alias("o")).groupBy("o.rule", "o.value").count()
        values = F.sort_array(F.collect_list("value"))
        listed = {r["rule"]: r for r in counted.groupBy("rule").agg(
            F.sum("count").alias("n"), values.alias("values"), F.max(F.col("value").isNull()).alias("nulls")).collect()}
    rows = []
    for col, check, i, arg in plan:
        if check == "null_check":
            k = row[f"nn{i}"]
            rows.append((col, check, k == 0, k, (100.0 * k / n) if n else 0.0, None, None, None))
        elif check == "range_check":
            k = row[f"rg{i}"]
            rows.append((col, check, k == 0, k, None, float(arg[0]), float(arg[1]), None))
        else:
            k, vals = 0, []
            if i in listed:
                k, vals = listed[i]["n"], listed[i]["values"] + [None] * listed[i]["nulls"]
            rows.append((col, check, k == 0, k, None, None, None, vals))
    return df, spark.createDataFrame(rows, REPORT_SCHEMA)


def check_unique(tables: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Repeated non-null values in declared unique columns: (table, column, value, occurrences)."""
    parts = []
    for table_name, df, column in tables:
        parts.append(
            df.where(q(column).isNotNull())
            .groupBy(q(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    "value", "occurrences")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(child: DataFrame, refs: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Non-null child values matching no parent row: (constraint, value, sales_rows).

    The child side is counted per value first, so the anti-join sees one row per
    value however skewed the child is.
    """
    parts = []
    for column, parent, parent_col in refs:
        counted = child.where(q(column).isNotNull()).groupBy(q(column).alias("value")).agg(
            F.count(F.lit(1)).alias("sales_rows"))
        keys = parent.select(q(parent_col).alias("value")).distinct()
        parts.append(counted.join(keys, "value", "left_anti")
                     .select(F.lit(column).alias("constraint"), "value", "sales_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_type_bounds(tables: Sequence[tuple[str, DataFrame, Mapping[str, int]]]) -> DataFrame:
    """Per text column with a length limit: violations, longest value, passed."""
    spark = None
    rows = []
    for table_name, df, limits in tables:
        spark = df.sparkSession
        cols = [c for c in limits if c in df.columns]
        if not cols:
            continue
        aggs = []
        for i, c in enumerate(cols):
            ln = F.length(q(c))
            aggs += [F.count_if(ln > limits[c]).alias(f"v{i}"), F.max(ln).alias(f"l{i}")]
        r = df.agg(*aggs).first()
        for i, c in enumerate(cols):
            rows.append((table_name, c, limits[c], r[f"v{i}"], r[f"l{i}"], r[f"v{i}"] == 0))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, max_length int, violations bigint, longest int, passed boolean")


def conform_not_null(df: DataFrame, not_null: Sequence[str]) -> DataFrame:
    """Add `valid` and `reason` ('null <column>' for the first null declared column)."""
    reason = None
    for c in not_null:
        cond = q(c).isNull()
        reason = F.when(cond, F.lit(f"null {c}")) if reason is None else reason.when(cond, F.lit(f"null {c}"))
    reason = reason if reason is not None else F.lit(None).cast("string")
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).select(
        *[q(c) for c in df.columns], "valid", "reason")
