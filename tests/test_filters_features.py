import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.operators.features import create_features
from ledgerline.operators.filters import filter_data


def test_not_in_keeps_nulls_and_in_counts_them(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "c string")
    assert sorted(r["c"] or "" for r in filter_data(df, {"c": {"not_values": ["a"]}}).collect()) == ["", "b"]
    assert filter_data(df, {"c": {"values": ["a", None]}}).count() == 2


def test_equals_none_matches_nothing_and_absent_column_ignored(spark):
    df = spark.createDataFrame([("a",), (None,)], "c string")
    assert filter_data(df, {"c": None}).count() == 0
    assert filter_data(df, {"zz": 1}).count() == 2


def test_range_is_inclusive_and_drops_nulls(spark):
    df = spark.createDataFrame([(1,), (5,), (9,), (None,)], "v int")
    assert sorted(r["v"] for r in filter_data(df, {"v": {"min": 1, "max": 5}}).collect()) == [1, 5]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.sampled_from(["x", "y", "z", None]), min_size=0, max_size=12),
       st.lists(st.sampled_from(["x", "y", None]), min_size=1, max_size=3))
def test_in_and_not_in_partition_the_input(spark, values, listed):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    kept = filter_data(df, {"c": {"values": listed}}).count()
    dropped = filter_data(df, {"c": {"not_values": listed}}).count()
    assert kept + dropped == len(values)


def test_features_apply_in_order_and_skip_bad_expressions(spark):
    df = spark.createDataFrame([(2, 3)], "a int, b int")
    with pytest.warns(UserWarning):
        out = create_features(df, {
            "s": {"type": "derived", "expression": "a + b"},
            "t": {"type": "derived", "expression": "s * 2"},
            "bad": {"type": "derived", "expression": "no_such_column + 1"},
        })
    row = out.first()
    assert (row["s"], row["t"]) == (5, 10)
    assert "bad" not in out.columns


def test_date_features_monday_is_zero(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (None,)], "d date")
    out = create_features(df, {"d": {"type": "date_features", "column": "d"}}).orderBy("d_year")
    rows = out.collect()
    assert [rows[1]["d_year"], rows[1]["d_month"], rows[1]["d_day"], rows[1]["d_weekday"]] == [2024, 1, 1, 0]
    assert rows[0]["d_weekday"] is None


def test_date_features_reject_text(spark):
    df = spark.createDataFrame([("2024-01-01",)], "d string")
    with pytest.raises(TypeError):
        create_features(df, {"d": {"type": "date_features", "column": "d"}})


def test_one_hot_null_row_all_false(spark):
    df = spark.createDataFrame([("x",), ("y",), (None,)], "c string")
    out = create_features(df, {"c": {"type": "categorical_encoding", "column": "c"}})
    assert [c for c in out.columns if c.startswith("c_")] == ["c_x", "c_y"]
    last = out.where("c IS NULL").first()
    assert (last["c_x"], last["c_y"]) == (False, False)


def test_numbers_in_a_text_column_are_compared_as_numbers(spark):
    df = spark.createDataFrame([("9",), ("346.11",), ("-1",), ("-N/A",), (None,)], "v string")
    assert {r["v"] for r in filter_data(df, {"v": {"min": 0}}).collect()} == {"9", "346.11"}
    assert {r["v"] for r in filter_data(df, {"v": {"min": -5, "max": 10.5}}).collect()} == {"9", "-1"}
    assert [r["v"] for r in filter_data(df, {"v": 9}).collect()] == ["9"]


@pytest.mark.parametrize("filters, pushed", [({"k": {"values": [1, 2]}}, "In(k"), ({"k": 1}, "EqualTo(k,1)"), ({"k": {"not_values": [1, 2]}}, "Or(IsNull(k),Not(In(k")])
def test_filters_reach_the_scan(spark, scratch, filters, pushed):
    spark.createDataFrame([(1,), (3,), (None,)], "k int").write.parquet(f"{scratch}/t")
    plan = filter_data(spark.read.parquet(f"{scratch}/t"), filters)._jdf.queryExecution().executedPlan().toString()
    assert pushed in plan.split("PushedFilters:")[1]


def test_one_hot_has_a_column_for_each_of_many_categories(spark):
    df = spark.range(1001).selectExpr("cast(id as string) as c")
    assert len(create_features(df, {"f": {"type": "categorical_encoding", "column": "c"}}).columns) == 1002
