"""Row filters driven by a config mapping, conditions combined with AND.

`{col: {'min': a, 'max': b}}` keeps an inclusive range (nulls dropped);
`{col: {'values': [...]}}` keeps listed values (null matches only if listed);
`{col: {'not_values': [...]}}` is its complement, so it keeps nulls unless null is listed;
`{col: value}` keeps rows equal to a scalar (None matches nothing).
A text column is compared with numbers as numbers; text that is none meets no such condition.
Absent columns and unknown condition keys are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from numbers import Number

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.clean import q


def in_list(c: Column, values: Sequence) -> Column:
    """True when c is a listed value, or null with null listed.

    Null, not false, for an unlisted null: a filter drops both, and Spark can push the plain
    condition into the scan.
    """
    listed = [v for v in values if v is not None]
    pred = c.isin(listed) if listed else F.lit(False)
    if any(v is None for v in values):
        pred = pred | c.isNull()
    return pred


def not_in_list(c: Column, values: Sequence) -> Column:
    """True when c is none of the listed values; a null passes unless null is listed."""
    listed = [v for v in values if v is not None]
    other = ~c.isin(listed) if listed else F.lit(True)
    return c.isNotNull() & other if any(v is None for v in values) else c.isNull() | other


def in_range(c: Column, lo=None, hi=None) -> Column:
    pred = c.isNotNull()
    if lo is not None:
        pred = pred & (c >= F.lit(lo))
    if hi is not None:
        pred = pred & (c <= F.lit(hi))
    return pred


def equals(c: Column, value) -> Column:
    if value is None:
        return F.lit(False)
    return c == F.lit(value)


def comparable(df: DataFrame, name: str, *values) -> Column:
    """The column, read as numbers where it is text and a value to compare it with is a number."""
    numeric = any(isinstance(v, Number) and not isinstance(v, bool) for v in values)
    if numeric and isinstance(df.schema[name].dataType, T.StringType):
        return F.nanvl(q(name).try_cast("double"), F.lit(None))
    return q(name)


def filter_predicate(df: DataFrame, filters: Mapping) -> Column:
    pred = F.lit(True)
    for name, cond in filters.items():
        if name not in df.columns:
            continue
        c = q(name)
        if isinstance(cond, Mapping):
            if "min" in cond or "max" in cond:
                pred = pred & in_range(comparable(df, name, cond.get("min"), cond.get("max")), cond.get("min"), cond.get("max"))
            if "values" in cond:
                pred = pred & in_list(c, cond["values"])
            if "not_values" in cond:
                pred = pred & not_in_list(c, cond["not_values"])
        else:
            pred = pred & equals(comparable(df, name, cond), cond)
    return pred


def filter_data(df: DataFrame, filters: Mapping) -> DataFrame:
    """Apply every condition in one filter, which Catalyst can push into the scan."""
    return df.where(filter_predicate(df, filters))
