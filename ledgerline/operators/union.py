"""UNION ALL by column name: missing columns become null and conflicting types widen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.clean import q

_NUMERIC_RANK = [T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType]

# Decimal digits that hold every value of a whole-number type.
_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}


def _wider(a: T.DataType, b: T.DataType) -> T.DataType:
    if a == b:
        return a
    ra = next((i for i, t in enumerate(_NUMERIC_RANK) if isinstance(a, t)), None)
    rb = next((i for i, t in enumerate(_NUMERIC_RANK) if isinstance(b, t)), None)
    if ra is not None and rb is not None:
        return _NUMERIC_RANK[max(ra, rb)]()
    if {type(a), type(b)} & {T.FloatType, T.DoubleType} and {type(a), type(b)} & {T.DecimalType}:
        return T.DoubleType()
    a, b = (T.DecimalType(_DIGITS[type(t)], 0) if type(t) in _DIGITS and isinstance(other, T.DecimalType) else t for t, other in ((a, b), (b, a)))
    if isinstance(a, T.DecimalType) and isinstance(b, T.DecimalType):
        scale = max(a.scale, b.scale)
        digits = max(a.precision - a.scale, b.precision - b.scale)
        return T.DecimalType(min(38, digits + scale), scale)
    if {type(a), type(b)} <= {T.DateType, T.TimestampNTZType}:
        return T.TimestampNTZType()
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    return T.StringType()


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name; the first frame's order, then new columns in order of appearance."""
    if not frames:
        raise ValueError("nothing to union")
    types: dict[str, T.DataType] = {}
    for df in frames:
        for f in df.schema.fields:
            types[f.name] = _wider(types[f.name], f.dataType) if f.name in types else f.dataType
    out = None
    for df in frames:
        aligned = df.select(*[
            (q(c).cast(t) if c in df.columns else F.lit(None).cast(t)).alias(c) for c, t in types.items()])
        out = aligned if out is None else out.unionByName(aligned)
    return out
