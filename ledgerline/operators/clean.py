"""Cleaning and casting operators.

Every function takes and returns a DataFrame, so they chain with `df.transform`.
Statistics that decide the output schema (null shares, cast failures) come from one
aggregation over the whole input; nothing is sampled.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
import warnings
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.columns import ntz_lit

log = logging.getLogger("ledgerline.clean")

NUMERIC_TYPES = (
    T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType,
)


def q(name: str) -> Column:
    """Column by exact name; names may hold dots or spaces."""
    return F.col(f"`{name.replace('`', '``')}`")


def warn(message: str) -> None:
    log.warning(message)
    warnings.warn(message, UserWarning, stacklevel=3)


def _nan_to_null(df: DataFrame) -> DataFrame:
    """Float NaN means missing, as in the extracts; turn it into null."""
    cols = []
    changed = False
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            cols.append(F.nanvl(q(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
            changed = True
        else:
            cols.append(q(f.name))
    return df.select(*cols) if changed else df


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column (nulls compare equal).

    Copies are combined before the shuffle, so a row that repeats very often stays small.
    """
    return df.dropDuplicates() if df.columns else df


def null_counts(df: DataFrame, distinct: bool = False) -> tuple[int, dict[str, int]]:
    """Row count and per-column null count; with `distinct`, repeated rows count once.

    Distinct rows are told apart by a 128-bit fingerprint of their values together with a map of
    their nulls, so no row is shuffled whole and nothing is written.
    """
    nulls = F.concat(*[F.when(q(c).isNull(), "1").otherwise("0") for c in df.columns], F.lit(""))
    rows = df.select(nulls.alias("nulls"))
    if distinct:
        values = [q(c) for c in df.columns]
        rows = df.select(nulls.alias("nulls"), F.xxhash64(*values), F.xxhash64(F.lit(1), *values)).distinct()
    counted = rows.groupBy("nulls").agg(F.count(F.lit(1)).alias("n"))
    having = [F.coalesce(F.sum(F.when(F.substring("nulls", i, 1) == "1", F.col("n"))), F.lit(0)) for i in range(1, len(df.columns) + 1)]
    total, *missing = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), *having).first()
    return total, dict(zip(df.columns, missing))


#: Distinct rows are estimated within this factor, ten times the estimate's standard error, and a few rows.
ESTIMATE_ERROR = 0.025
ESTIMATE_FACTOR = 1.25
ESTIMATE_ROWS = 10


def clearly_dense(df: DataFrame, missing_threshold: float) -> dict[str, bool | None]:
    """Whether each column's null share among distinct rows keeps to the threshold; None if it is too near to tell.

    Rows are counted per set of null columns by a sketch of fixed size, so no task holds its rows.
    """
    nulls = F.concat(*[F.when(q(c).isNull(), "1").otherwise("0") for c in df.columns], F.lit(""))
    seen = df.groupBy(nulls.alias("nulls")).agg(
        F.count(F.lit(1)).alias("n"), F.approx_count_distinct(F.xxhash64(*[q(c) for c in df.columns]), ESTIMATE_ERROR).alias("about")).collect()
    found = {}
    for i, c in enumerate(df.columns):
        low, high = [0, 0], [0, 0]  # distinct rows with a value, and without
        for r in seen:
            missing = int(r["nulls"][i])
            low[missing] += max(1, r["about"] / ESTIMATE_FACTOR - ESTIMATE_ROWS)
            high[missing] += min(r["n"], r["about"] * ESTIMATE_FACTOR + ESTIMATE_ROWS)
        if not high[1] or high[1] <= missing_threshold * (high[1] + low[0]):
            found[c] = True
        else:
            found[c] = False if low[1] > missing_threshold * (low[1] + high[0]) else None
    return found


def dense_columns(df: DataFrame, missing_threshold: float = 0.5, distinct: bool = False) -> list[str]:
    """Columns whose null share does not exceed the threshold; all of them on an empty frame.

    With `distinct`, repeated rows count once. They are told apart one by one only where an
    estimate leaves a column's share in doubt.
    """
    if distinct and df.columns:
        found = clearly_dense(df, missing_threshold)
        if None not in found.values():
            return [c for c in df.columns if found[c]]
    total, nulls = null_counts(df, distinct)
    return [c for c in df.columns if not total or nulls[c] / total <= missing_threshold]


def drop_sparse_columns(df: DataFrame, missing_threshold: float = 0.5) -> DataFrame:
    return df.select(*[q(c) for c in dense_columns(df, missing_threshold)])


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows holding a null in any column."""
    if not df.columns:
        return df
    cond = None
    for c in df.columns:
        term = q(c).isNotNull()
        cond = term if cond is None else (cond & term)
    return df.where(cond)


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


#: Values that are few enough to be sorted in one buffer.
FEW_VALUES = 10_000


@dataclass
class Sought:
    """The value at one place of a column's order, known to lie between two others."""
    value: Column
    place: int  # among the values between the bounds, from 0
    size: int  # number of values between the bounds
    low: float = float("-inf")
    high: float = float("inf")
    found: float | None = None

    def inside(self) -> Column:
        bounds = (self.value > self.low, self.low > float("-inf")), (self.value < self.high, self.high < float("inf"))
        return reduce(Column.__and__, [test for test, needed in bounds if needed], self.value.isNotNull())

    def narrow(self, first: float, second: float, counts: tuple[int, ...]) -> None:
        """Settle for `first`, `second` or one of the gaps around them, whose sizes are in `counts`."""
        gaps = [(self.low, first), None, (first, second), None, (second, self.high)]
        for gap, value, count in zip(gaps, (None, first, None, second, None), counts):
            if self.place < count:
                self.found, self.size = value, count
                self.low, self.high = gap or (self.low, self.high)
                return
            self.place -= count


def find_places(df: DataFrame, sought: list[Sought]) -> None:
    """Find exact values by place without sorting a column or holding it in one buffer.

    Two estimates on either side of the place leave a narrow gap, and exact counts tell whether
    the value is one of them or in which gap it lies. Each round shrinks the gap about
    a thousandfold, and serves all columns in two passes.
    """
    while open_ones := [s for s in sought if s.found is None]:
        looks = []
        for s in open_ones:
            values = F.when(s.inside(), s.value)
            if s.size <= FEW_VALUES:
                looks.append(F.get(F.sort_array(F.collect_list(values)), s.place))
            else:
                around = [min(1.0, max(0.0, s.place / s.size + step)) for step in (-0.0005, 0.0005)]
                looks.append(F.percentile_approx(values, around, 10_000))
        estimates = list(zip(open_ones, df.agg(*looks).first()))
        wide = []
        for s, seen in estimates:
            if s.size <= FEW_VALUES:
                s.found = seen
            else:
                wide.append((s, *seen))
        if wide:
            counts = df.agg(*[F.count_if(s.inside() & test) for s, a, b in wide for test in (
                s.value < a, s.value == a, (s.value > a) & (s.value < b), (s.value == b) & F.lit(a < b), s.value > b)]).first()
            for i, (s, a, b) in enumerate(wide):
                s.narrow(a, b, counts[5 * i:5 * i + 5])


def exact_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """The exact median of each numeric column, None without values."""
    if not columns:
        return {}
    values = [q(c).cast("double") for c in columns]
    sizes = df.agg(*[F.count(v) for v in values]).first()
    middle = {c: [Sought(v, place, n) for place in ((n - 1) // 2, n // 2)] for c, v, n in zip(columns, values, sizes) if n}
    find_places(df, [s for pair in middle.values() for s in pair])
    return {c: 0.5 * middle[c][0].found + 0.5 * middle[c][1].found if c in middle else None for c in columns}


def fill_median(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Fill nulls of numeric (not boolean) columns with the column's exact median.

    Every such column becomes double, since the median of an even count is the mean of
    the two middle values; the output types do not depend on the data. An all-null column
    stays null.
    """
    df = _nan_to_null(df)
    wanted = set(df.columns if columns is None else columns)
    medians = exact_medians(df, [f.name for f in df.schema.fields if _is_numeric(f.dataType) and f.name in wanted])
    filled = lambda c: F.coalesce(q(c).cast("double"), F.lit(medians[c]).cast("double")).alias(c)
    return df.select(*[filled(c) if c in medians else q(c) for c in df.columns])


def column_modes(df: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """Most frequent non-null value per column, ties to the smallest by code point.

    Values of all columns are counted in one distributed group-by (partial counts
    combine on the map side); the winner per column comes from a streaming
    `min_by`, so no task holds a column's distinct values at once.
    """
    if not columns:
        return {}
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("col"), q(c).cast("string").alias("val")) for c in columns])
    )
    counted = (
        df.select(pairs.alias("p"))
        .select("p.col", "p.val")
        .where(F.col("val").isNotNull())
        .groupBy("col", "val")
        .count()
    )
    best = counted.groupBy("col").agg(
        F.min_by("val", F.struct((-F.col("count")).alias("neg"), F.col("val").alias("v"))).alias("mode")
    )
    found = {r["col"]: r["mode"] for r in best.collect()}
    return {c: found.get(c) for c in columns}


def fill_mode(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Fill nulls of string columns with the column's most frequent value."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if columns is not None:
        wanted = set(columns)
        text = [c for c in text if c in wanted]
    if not text:
        return df
    total, nulls = null_counts(df.select(*[q(c) for c in text]))
    need = [c for c in text if nulls[c] > 0]
    modes = column_modes(df, need)
    out = []
    for c in df.columns:
        if modes.get(c) is not None:
            out.append(F.coalesce(q(c), F.lit(modes[c])).alias(c))
        else:
            out.append(q(c))
    return df.select(*out)


def clean_data(
    df: DataFrame,
    remove_duplicates: bool = True,
    handle_missing: str = "drop",
    missing_threshold: float = 0.5,
) -> DataFrame:
    """Remove exact repeats, then handle missing values.

    `drop`: drop columns whose null share (repeats counted once) exceeds the threshold, then
    rows with any null left. `fill`: numeric nulls get the median, text nulls the
    mode. Any other value leaves nulls alone. An empty frame keeps all its columns.
    The null shares come from a narrow pass of their own; nothing is written.
    """
    df = _nan_to_null(df)
    if handle_missing == "drop":
        dense = dense_columns(df, missing_threshold, distinct=remove_duplicates)
        return drop_null_rows((dedup_rows(df) if remove_duplicates else df).select(*[q(c) for c in dense]))
    if remove_duplicates:
        df = dedup_rows(df)
    return fill_mode(fill_median(df)) if handle_missing == "fill" else df


def snake_case(name: str) -> str:
    """Every character outside A-Z, a-z, 0-9 and _ becomes _, then lower case, outer _ stripped."""
    return re.sub(r"[^A-Za-z0-9_]", "_", name).lower().strip("_")


def standardize_name(name: str, naming_convention: str = "snake_case") -> str:
    if naming_convention == "snake_case":
        return snake_case(name)
    if naming_convention == "lower":
        return name.lower().strip()
    if naming_convention == "upper":
        return name.upper().strip()
    return name


def standardize_columns(df: DataFrame, naming_convention: str = "snake_case") -> DataFrame:
    """Rename columns to a naming convention; two columns mapping to one name is an error."""
    names = [standardize_name(c, naming_convention) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both standardise to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def project_rename(df: DataFrame, columns: Mapping[str, str] | Iterable[str]) -> DataFrame:
    """Select, reorder and rename: a list keeps names, a mapping renames old -> new."""
    if isinstance(columns, Mapping):
        return df.select(*[q(a).alias(b) for a, b in columns.items()])
    return df.select(*[q(c) for c in columns])


# Type names accepted by cast_types, with the Spark type each becomes.
DTYPE_NAMES = {
    "int": "bigint", "int64": "bigint", "Int64": "bigint", "long": "bigint", "bigint": "bigint",
    "int32": "int", "Int32": "int", "integer": "int",
    "int16": "smallint", "int8": "tinyint",
    "float": "double", "float64": "double", "double": "double", "float32": "float",
    "str": "string", "string": "string", "object": "string",
    "bool": "boolean", "boolean": "boolean",
    "datetime": "timestamp_ntz", "datetime64": "timestamp_ntz", "datetime64[ns]": "timestamp_ntz",
    "timestamp": "timestamp_ntz", "date": "date",
    "category": "string",
}

DEFAULT_DATETIME_FORMATS = ("yyyy-MM-dd'T'HH:mm:ss'Z'", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss",
                            "yyyy-MM-dd", "MM/dd/yyyy")


def _wall_time(c: Column, fmt: str) -> Column:
    """Text as a timestamp without zone, or null; the session's zone has no say.

    The text is read as UTC and its distance from 1970 added to that date. A format with a
    zone of its own is converted to the session's zone instead.
    """
    if re.search("[VzOXxZ]", re.sub("'[^']*'", "", fmt)):
        return F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz")
    micros = F.unix_micros(F.try_to_timestamp(F.concat(c, F.lit("+00:00")), F.lit(fmt + "XXX")))
    zero = F.lit(0)
    seconds = (micros.cast("decimal(18,0)") * F.lit(Decimal("0.000001"))).cast("decimal(18,6)")
    return ntz_lit(dt.datetime(1970, 1, 1)) + F.make_dt_interval(zero, zero, zero, seconds)


def _converted(c: Column, source: T.DataType, target: str, formats) -> Column:
    if target == "timestamp_ntz" and isinstance(source, T.StringType):
        return F.coalesce(*[_wall_time(c, fmt) for fmt in formats])
    if target == "boolean" and isinstance(source, T.StringType):
        low = F.lower(F.trim(c))
        return (F.when(low.isin("true", "t", "yes", "y", "1"), F.lit(True))
                .when(low.isin("false", "f", "no", "n", "0"), F.lit(False)))
    return c.try_cast(target)


def cast_types(
    df: DataFrame,
    type_mapping: Mapping[str, str],
    datetime_formats: Iterable[str] = DEFAULT_DATETIME_FORMATS,
) -> DataFrame:
    """Cast columns to requested types, all or nothing per column.

    A column converts only if every non-null value converts; otherwise it keeps its
    type and values and a warning names it. Absent columns are skipped. Failures of
    all columns are counted in one aggregation.
    """
    formats = tuple(datetime_formats)
    plan = {}
    for name, dtype in type_mapping.items():
        if name not in df.columns:
            log.info("cast_types: column %s is absent, skipped", name)
            continue
        target = DTYPE_NAMES.get(dtype, dtype)
        plan[name] = target
    if not plan:
        return df
    types = {f.name: f.dataType for f in df.schema.fields}
    conv = {n: _converted(q(n), types[n], t, formats) for n, t in plan.items()}
    fails = df.agg(*[
        F.count_if(q(n).isNotNull() & conv[n].isNull()).alias(f"f{i}") for i, n in enumerate(plan)
    ]).first()
    out = []
    for c in df.columns:
        if c in plan:
            i = list(plan).index(c)
            if fails[f"f{i}"]:
                warn(f"cast_types: column {c!r} left as {types[c].simpleString()}: "
                     f"{fails[f'f{i}']} values do not convert to {plan[c]}")
                out.append(q(c))
            else:
                out.append(conv[c].alias(c))
        else:
            out.append(q(c))
    return df.select(*out)


def cast_datetime(
    df: DataFrame, column: str, formats: Iterable[str] = DEFAULT_DATETIME_FORMATS
) -> DataFrame:
    """Parse a text column into timestamps, or leave it unchanged if any value fails."""
    return cast_types(df, {column: "datetime"}, formats)
