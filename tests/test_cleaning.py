import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import clean
from ledgerline.operators.clean import (
    cast_datetime, cast_types, clean_data, dedup_rows, dense_columns, exact_medians, fill_median, fill_mode, null_counts, snake_case,
    standardize_columns,
)


def test_dedup_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    assert dedup_rows(df).count() == 2


def test_sparse_column_dropped_after_dedup(spark):
    # 4 distinct rows: a has 2 nulls (kept, share 0.5), b has 3 (dropped)
    df = spark.createDataFrame([(1, None), (None, None), (3, None), (None, 4), (1, None)], "a int, b int")
    out = clean_data(df)
    assert out.columns == ["a"]
    assert sorted(r["a"] for r in out.collect()) == [1, 3]


def test_empty_frame_keeps_columns(spark):
    df = spark.createDataFrame([], "a int, b string")
    assert clean_data(df).columns == ["a", "b"]


def test_fill_median_interpolates_and_widens(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "v int")
    out = fill_median(df)
    assert dict(out.dtypes)["v"] == "double"
    assert sorted(r["v"] for r in out.collect()) == [1.0, 2.0, 2.5, 3.0, 4.0]


def test_fill_median_all_null_stays_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "v int")
    assert [r["v"] for r in fill_median(df).collect()] == [None, None]


def test_fill_mode_tie_goes_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), (None,)], "s string")
    assert sorted(r["s"] for r in fill_mode(df).collect()) == ["a", "a", "b", "c"]


def test_fill_mode_empty_string_is_a_value(spark):
    df = spark.createDataFrame([("",), ("",), ("x",), (None,)], "s string")
    assert sorted(r["s"] for r in fill_mode(df).collect()) == ["", "", "", "x"]


def test_snake_case_rules():
    assert snake_case("Unit  Price ($)") == "unit__price"
    assert snake_case("userId") == "userid"
    assert snake_case("a.b") == "a_b"
    assert snake_case("User ID") == "user_id"


def test_standardize_columns_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int")
    with pytest.raises(ValueError):
        standardize_columns(df)


def test_cast_datetime_all_or_nothing(spark):
    good = spark.createDataFrame([("2024-01-01",), (None,)], "t string")
    assert dict(cast_datetime(good, "t").dtypes)["t"] == "timestamp_ntz"
    bad = spark.createDataFrame([("2024-01-01",), ("oops",)], "t string")
    with pytest.warns(UserWarning):
        out = cast_datetime(bad, "t")
    assert dict(out.dtypes)["t"] == "string"
    assert sorted(r["t"] for r in out.collect()) == ["2024-01-01", "oops"]


def test_cast_types_skips_absent_and_keeps_category(spark):
    df = spark.createDataFrame([("12", "F", dt.date(2024, 1, 2))], "id string, g string, d date")
    out = cast_types(df, {"id": "int64", "g": "category", "missing": "int32", "d": "datetime"})
    assert out.dtypes == [("id", "bigint"), ("g", "string"), ("d", "timestamp_ntz")]
    assert out.first()["d"] == dt.datetime(2024, 1, 2)


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (3.0,)], "v double")
    out = fill_median(df)
    assert sorted(r["v"] for r in out.collect()) == [1.0, 2.0, 3.0]
    assert clean_data(df).where(F.isnan("v")).count() == 0


def test_cast_datetime_keeps_wall_time_in_a_daylight_saving_gap(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10T02:30:00Z",), ("03/10/2024",), ("1969-12-31 23:59:59",), (None,)], "t string")
        got = [str(r["t"]) for r in cast_datetime(df, "t").select(F.col("t").cast("string").alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2024-03-10 02:30:00", "2024-03-10 00:00:00", "1969-12-31 23:59:59", "None"]


def test_null_counts_of_distinct_rows(spark):
    rows = [(1, None, "a"), (None, 1, "a"), (1, None, "a"), (None, None, None), (None, None, None), (1, None, "b")]
    df = spark.createDataFrame(rows * 3, "a int, `b.c` int, d string")
    assert null_counts(df, distinct=True) == (4, {"a": 2, "b.c": 3, "d": 1})
    assert null_counts(df) == (18, {"a": 9, "b.c": 15, "d": 6})


def test_repeats_are_combined_before_the_shuffle(spark, capsys):
    dedup_rows(spark.createDataFrame([(1, "a")], "a int, b string")).explain()
    plan = capsys.readouterr().out
    assert plan.count("HashAggregate") == 2 and plan.rindex("HashAggregate") > plan.index("Exchange")


def test_medians_are_exact_without_holding_a_column(spark, monkeypatch):
    import random
    import statistics
    rng = random.Random(4)
    monkeypatch.setattr(clean, "FEW_VALUES", 5)
    columns = {
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(801)],
        "two": [1.0, 2.0] * 400 + [None], "same": [7.0] * 801, "none": [None] * 801, "one": [3.5] + [None] * 800,
        "skewed": [0.0] * 500 + [rng.random() for _ in range(301)], "even": [float(i) for i in range(800)] + [None]}
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns))
    expected = {c: statistics.median([x for x in v if x is not None]) if any(x is not None for x in v) else None for c, v in columns.items()}
    assert exact_medians(df, list(columns)) == expected


def test_sparse_columns_are_found_without_telling_all_rows_apart(spark, monkeypatch):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 10 > 0, F.col("id")).alias("dense"), F.when(F.col("id") % 10 == 0, F.col("id")).alias("sparse"))
    # Repeats of rows without `dense` would make it sparse if each of them counted.
    repeated = rows.unionByName(spark.range(100_000).select(F.lit(0).cast("long").alias("id"), F.lit(None).cast("long").alias("dense"), F.lit(0).cast("long").alias("sparse")))
    half = spark.createDataFrame([(1, None), (1, None), (2, 5)], "a int, b int")
    assert dense_columns(half, distinct=True) == ["a", "b"] and dense_columns(half) == ["a"]
    monkeypatch.setattr(clean, "null_counts", None)
    assert dense_columns(repeated, distinct=True) == ["id", "dense"]
