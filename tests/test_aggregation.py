from ledgerline.operators.aggregate import aggregate_data, histogram, top_value_per_group, value_counts
from ledgerline.plans.dashboard import age_bands
from ledgerline.functions.columns import age_group, is_active
import datetime as dt
from pyspark.sql import functions as F


def test_aggregate_drops_null_keys_and_handles_all_null_groups(spark):
    df = spark.createDataFrame([("a", None), ("a", None), (None, 3)], "k string, v int")
    out = aggregate_data(df, "k", {"v": ["sum", "count", "mean", "size"]}).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["v_sum"], r["v_count"], r["v_mean"], r["v_size"]) == (0, 0, None, 2)


def test_histogram_counts_and_last_bin_closed(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "v double")
    rows = histogram(df, "v", 2).collect()
    assert [(r["bin"], r["bin_lo"], r["bin_hi"], r["count"]) for r in rows] == [(1, 0.0, 5.0, 1), (2, 5.0, 10.0, 2)]


def test_histogram_constant_column_spans_one(spark):
    df = spark.createDataFrame([(7.0,), (7.0,)], "v double")
    rows = histogram(df, "v", 4).collect()
    assert rows[0]["bin_lo"] == 6.5 and rows[-1]["bin_hi"] == 7.5
    assert sum(r["count"] for r in rows) == 2


def test_top_value_tie_goes_to_smallest(spark):
    counts = spark.createDataFrame([(1, "b", 2), (1, "a", 2), (2, "z", 1), (2, "y", 3)], "k int, v string, n long")
    got = {r["k"]: r["v"] for r in top_value_per_group(counts, "k", "v", "n").collect()}
    assert got == {1: "a", 2: "y"}


def test_value_counts_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), (None,), ("a",), ("c",)], "c string")
    assert [(r["value"], r["count"]) for r in value_counts(df, "c").collect()] == [("a", 2), ("b", 2), ("c", 1)]


def test_age_group_and_dashboard_bands_differ_at_edges(spark):
    df = spark.createDataFrame([(17,), (25,), (45,), (101,), (None,)], "age int")
    groups = [r["g"] for r in df.select(age_group(F.col("age")).alias("g")).collect()]
    assert groups == ["18-24", "25-34", "45-54", "55+", "55+"]
    bands = {r["age_band"]: r["users"] for r in age_bands(df).collect()}
    assert bands == {"18-24": 2, "25-34": 0, "35-44": 1, "45+": 0}


def test_is_active_edges(spark):
    as_of = dt.date(2024, 3, 1)
    df = spark.createDataFrame([(as_of - dt.timedelta(days=30),), (as_of - dt.timedelta(days=31),), (None,)],
                               "d date")
    assert [r["a"] for r in df.select(is_active(F.col("d"), as_of).alias("a")).collect()] == [True, False, False]
