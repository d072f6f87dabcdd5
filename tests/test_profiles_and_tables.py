"""Table profiles, column types, backups, database loads and short dashboard lists, against values worked out by hand."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.aggregate import preview_rows
from ledgerline.operators.clean import project_rename
from ledgerline.operators.quality import check_type_bounds
from ledgerline.plans import dashboard
from ledgerline.plans.etl import transform_products, transform_sales
from ledgerline.plans.logs import transform_audit
from ledgerline.sources.catalog import table_profile
from ledgerline.sources.tables import read_table


@pytest.fixture()
def mixed(spark):
    return spark.createDataFrame(
        [(1, 2, "déjà", None, Decimal("1.50"), True, dt.date(2024, 1, 1)), (None, 3, "ab", None, None, None, None)],
        "small int, large long, text string, empty string, price decimal(10,2), flag boolean, day date")


def test_table_profile_counts_and_names_a_missing_table(spark, mixed):
    mixed.createOrReplaceTempView("mixed_rows")
    profile, sample, error = table_profile(spark, "mixed_rows", sample_rows=1)
    assert [tuple(r) for r in profile.collect()][2] == ("mixed_rows", 3, "text", "string", 7, 2)
    assert (profile.count(), sample.count(), error) == (7, 1, None)
    profile, sample, error = table_profile(spark, "no_such_table")
    assert profile.count() == 0 and sample is None and "no_such_table" in error["error"]


def test_type_bounds_count_characters(mixed):
    got = [tuple(r) for r in check_type_bounds([("t", mixed, {"text": 3, "empty": 5, "absent": 1})]).collect()]
    assert got == [("t", "text", 3, 1, 4, False), ("t", "empty", 5, 0, None, True)]


def test_projection_renames_and_orders(mixed):
    assert project_rename(mixed, {"large": "id", "text": "name"}).columns == ["id", "name"]
    assert [tuple(r) for r in project_rename(mixed, ["text", "large"]).collect()] == [("déjà", 2), ("ab", 3)]


def test_preview_is_in_key_order_with_nulls_last(mixed):
    assert [r["small"] for r in preview_rows(mixed, 2, "small").collect()] == [1, None]
    assert [r["large"] for r in preview_rows(mixed.orderBy(F.desc("large")), 1, "large").collect()] == [2]


def test_category_share_and_recent_sales(spark, sf0001):
    products = transform_products(read_table(spark, sf0001, "shop_products"))
    counts = Counter(r["category"] for r in products.collect())
    shares = {r["category"]: (r["products"], r["pct"]) for r in dashboard.category_share(products).collect()}
    assert {c: n for c, (n, _) in shares.items()} == counts
    assert all(abs(pct - 100 * n / sum(counts.values())) <= 0.0501 for n, pct in shares.values())
    sales = transform_sales(read_table(spark, sf0001, "purchases"))
    want = sorted(((-r["sale_date"].toordinal(), r["sale_id"]) for r in sales.collect()))[:10]
    assert [r["sale_id"] for r in dashboard.recent_sales(sales).collect()] == [s for _, s in want]


def test_audit_records_the_shape_after_each_step(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "id int, name string")
    steps = [("drop repeats", lambda d: d.distinct()), ("drop nulls", lambda d: d.dropna()), ("add", lambda d: d.withColumn("x", F.lit(1)))]
    audit, _, out = transform_audit(df, steps)
    assert [tuple(r) for r in audit.orderBy("step_no").collect()] == [(1, "drop repeats", 4, 2, 3, 2), (2, "drop nulls", 3, 2, 2, 2), (3, "add", 2, 2, 2, 3)]
    assert out.count() == 2
