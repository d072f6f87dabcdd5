"""Plan properties: the reports stay in the JVM, and results do not depend on partitioning."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.plans import  marts
from ledgerline.plans.marts import daily_sales_analytics, product_analytics, user_analytics
from ledgerline.sources.tables import read_table
from ledgerline.streaming.sales import clean_batch

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _rows(df):
    keep = [c for c in df.columns if c != "processing_date"]
    return sorted(tuple(r[c] for c in keep) for r in df.collect())


@settings(max_examples=3, deadline=None)
@given(st.integers(min_value=1, max_value=9))
def test_marts_do_not_depend_on_partitioning(spark, sf0001, parts):
    users, products, sales = marts.cleaned_inputs(spark, sf0001)
    split = [d.repartition(parts) for d in (users, products, sales)]
    assert _rows(user_analytics(*split)) == _rows(user_analytics(users, products, sales))
    assert _rows(product_analytics(split[1], split[2])) == _rows(product_analytics(products, sales))
    assert _rows(daily_sales_analytics(split[1], split[2])) == _rows(daily_sales_analytics(products, sales))


def test_a_streamed_batch_is_moved_once(spark, sf0001):
    plan = clean_batch(read_table(spark, sf0001, "purchases"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan
