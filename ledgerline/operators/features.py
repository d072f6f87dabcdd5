"""Feature columns, applied in order so a later feature can use an earlier one.

`{name: {'type': 'derived', 'expression': sql}}` adds a Spark SQL expression;
`{name: {'type': 'date_features', 'column': c}}` adds `{name}_year`, `_month`,
`_day` and `_weekday` (Monday 0); `{name: {'type': 'categorical_encoding',
'column': c}}` adds one boolean `{name}_{value}` per sorted non-null value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.clean import q, warn

def add_derived(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add a column from an expression; one that does not analyse is skipped with a warning."""
    try:
        out = df.withColumn(name, F.expr(expression))
        out.schema  # analyse now, not at the first action
        return out
    except (AnalysisException, Exception) as exc:  # parse errors surface as other types
        warn(f"feature {name!r}: expression {expression!r} skipped: {str(exc).splitlines()[0]}")
        return df


def add_date_features(df: DataFrame, name: str, column: str) -> DataFrame:
    dtype = df.schema[column].dataType
    if not isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        raise TypeError(f"date features need a date or timestamp column; {column} is {dtype.simpleString()}")
    c = q(column)
    return df.withColumns({
        f"{name}_year": F.year(c),
        f"{name}_month": F.month(c),
        f"{name}_day": F.dayofmonth(c),
        f"{name}_weekday": F.weekday(c),
    })


def add_one_hot(df: DataFrame, name: str, column: str, categories: Sequence | None = None) -> DataFrame:
    """One boolean column per category; a null row is false everywhere.

    Without given categories the distinct values are read first. Every one becomes a
    column, so only a column of few distinct values is fit for this.
    """
    c = q(column)
    if categories is None:
        found = df.where(c.isNotNull()).select(c.alias("v")).distinct().collect()
        categories = sorted(r["v"] for r in found)
    return df.withColumns({f"{name}_{v}": F.coalesce(c.eqNullSafe(F.lit(v)), F.lit(False)) for v in categories})


def create_features(df: DataFrame, feature_config: Mapping[str, Mapping]) -> DataFrame:
    for name, spec in feature_config.items():
        kind = spec.get("type")
        if kind == "derived":
            df = add_derived(df, name, spec["expression"])
        elif kind == "date_features":
            if spec.get("column") in df.columns:
                df = add_date_features(df, name, spec["column"])
        elif kind == "categorical_encoding":
            if spec.get("column") in df.columns:
                df = add_one_hot(df, name, spec["column"], spec.get("categories"))
        else:
            warn(f"feature {name!r}: unknown type {kind!r} skipped")
    return df
