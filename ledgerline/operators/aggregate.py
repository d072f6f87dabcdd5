"""Grouping operators: config-driven aggregation, top value per group, histograms,
value counts and previews."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.operators.clean import q


def top_value_per_group(counts: DataFrame, key: str, value: str, count: str = "n") -> DataFrame:
    """(key, value) with the largest count per key; ties go to the smallest value.

    `counts` holds one row per (key, value). The minimum of (-count, value) is a
    streaming aggregate with map-side partials, so a key with many values never
    has them gathered into one buffer.
    """
    order = F.struct((-F.col(count)).alias("neg"), F.col(value).alias("v"))
    return counts.groupBy(key).agg(F.min(order)["v"].alias(value))


def _agg_expr(column: str, func, order_by: Sequence[str] = ()) -> Column:
    c = q(column)
    if callable(func):
        return func(c)
    name = str(func)
    if name in ("first", "last"):
        if not order_by:
            raise ValueError(f"{name!r} needs order_by, since rows have no order of their own")
        pick = F.min_by if name == "first" else F.max_by
        return pick(c, F.when(c.isNotNull(), F.struct(*[q(o) for o in order_by])))
    table: dict[str, Callable[[], Column]] = {
        "sum": lambda: F.coalesce(F.sum(c), F.lit(0)),
        "mean": lambda: F.try_divide(F.sum(c), F.count(c)).cast("double"),
        "avg": lambda: F.try_divide(F.sum(c), F.count(c)).cast("double"),
        "min": lambda: F.min(c),
        "max": lambda: F.max(c),
        "median": lambda: F.median(c),
        "count": lambda: F.count(c),
        "size": lambda: F.count(F.lit(1)),
        "nunique": lambda: F.count_distinct(c),
        "std": lambda: F.stddev_samp(c),
        "var": lambda: F.var_samp(c),
        "sem": lambda: F.stddev_samp(c) / F.sqrt(F.count(c)),
        "prod": lambda: F.coalesce(F.product(c), F.lit(1.0)),
        "any": lambda: F.coalesce(F.bool_or(c.cast("boolean")), F.lit(False)),
        "all": lambda: F.coalesce(F.bool_and(c.cast("boolean")), F.lit(True)),
    }
    if name not in table:
        raise ValueError(f"unknown aggregation {name!r}")
    return table[name]()


def aggregate_data(df: DataFrame, group_by: Sequence[str] | str,
                   aggregations: Mapping[str, Sequence | str | Callable],
                   order_by: Sequence[str] | str = ()) -> DataFrame:
    """Group by keys and apply functions per column; outputs `{column}_{function}`.

    Rows with a null key are dropped. A single function name counts as a
    one-item list. `first` and `last` give the first and last value that is not null
    in the order of the `order_by` columns. The result is ordered by the keys.
    """
    keys = [group_by] if isinstance(group_by, str) else list(group_by)
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    missing = [c for c in keys + list(aggregations) + order if c not in df.columns]
    if missing:
        raise KeyError(f"columns not found: {missing}")
    exprs = []
    for column, funcs in aggregations.items():
        if isinstance(funcs, str) or callable(funcs):
            funcs = [funcs]
        for func in funcs:
            label = func if isinstance(func, str) else getattr(func, "__name__", "custom")
            exprs.append(_agg_expr(column, func, order).alias(f"{column}_{label}"))
    kept = df.dropna(subset=keys)
    return kept.groupBy(*[q(k) for k in keys]).agg(*exprs).orderBy(*[q(k) for k in keys])


def value_counts(df: DataFrame, column: str, value_name: str = "value") -> DataFrame:
    """Frequency of each non-null value, most frequent first, ties by value."""
    return (df.where(q(column).isNotNull())
            .groupBy(q(column).alias(value_name))
            .agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc(value_name)))


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width histogram from min to max with every bin present.

    Bin i covers [lo + (i-1)w, lo + i*w); the last also holds the maximum. A
    constant column spans lo - 0.5 to hi + 0.5. The range comes from one small
    aggregate; binning and counting are a plain group-by.
    """
    spark = df.sparkSession
    vals = df.select(q(column).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    row = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        lo, hi = 0.0, 1.0
    elif lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins

    def edge(i: Column) -> Column:
        return F.lit(lo) + i.cast("double") * F.lit(width)

    raw = F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int")
    raw = F.greatest(F.lit(0), F.least(F.lit(bins - 1), raw))
    # correct floating-point drift at the edges, as the edge formula defines them
    fixed = (F.when((F.col("v") < edge(F.col("i"))) & (F.col("i") > 0), F.col("i") - 1)
             .when((F.col("v") >= edge(F.col("i") + 1)) & (F.col("i") < bins - 1), F.col("i") + 1)
             .otherwise(F.col("i")))
    counted = (vals.withColumn("i", raw).withColumn("i", fixed)
               .groupBy((F.col("i") + 1).alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (frame.join(F.broadcast(counted), "bin", "left")
            .select(
                "bin",
                edge(F.col("bin") - 1).alias("bin_lo"),
                F.when(F.col("bin") == bins, F.lit(hi)).otherwise(edge(F.col("bin"))).alias("bin_hi"),
                F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            ).orderBy("bin"))


def preview_rows(df: DataFrame, n: int = 5, order_by: Sequence[str] | str | None = None) -> DataFrame:
    """First n rows in key order (or any n rows when no order is given)."""
    if order_by is None:
        return df.limit(n)
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*[q(k).asc_nulls_last() for k in keys]).limit(n)


def ranked(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number rows 1..n in order; meant for results already cut to a few rows."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
