import datetime as dt
import json
import os

import pytest

from ledgerline.operators.union import union_by_name
from ledgerline.plans.transform_chain import transform_data
from ledgerline.sources.rest import paginated_fetch


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_union_by_name_widens_types(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([(2.5,)], "n double")
    out = union_by_name([a, b])
    assert out.dtypes == [("n", "double"), ("s", "string")]
    assert sorted((r["n"], r["s"]) for r in out.collect()) == [(1.0, "x"), (2.5, None)]


def test_transform_chain_runs_steps_in_order(spark):
    df = spark.createDataFrame([("a", "1", 5), ("a", "2", 7), ("b", "3", 1), ("b", "3", 1)],
                               "`Store Name` string, Qty string, amt int")
    out = transform_data(df, {
        "type_mapping": {"qty": "int64"},
        "filters": {"amt": {"min": 2}},
        "features": {"double_amt": {"type": "derived", "expression": "amt * 2"}},
        "aggregation": {"group_by": ["store_name"], "aggregations": {"double_amt": "sum", "qty": ["max"]}},
    })
    assert [tuple(r) for r in out.collect()] == [("a", 24, 2)]


def test_paginated_fetch_stops_and_reports_errors(spark):
    # made-up API: /ok has two full pages then an empty one; /bad fails on page 2
    def transport(url, params, headers, timeout):
        page = params["page"]
        if url.endswith("/ok"):
            items = [{"id": page}] if page <= 2 else []
            return 200, "application/json", json.dumps({"data": items, "pagination": {"total_pages": 5}})
        if page == 1:
            return 200, "application/json", json.dumps([{"id": 9}])
        return 503, "text/html", "busy"

    eps = spark.createDataFrame([("http://api/ok",), ("http://api/bad",)], "endpoint string")
    rows = sorted((r["endpoint"], r["page"], r["error"]) for r in
                  paginated_fetch(eps, transport, sleep=lambda s: None).collect())
    assert rows == [("http://api/bad", 1, None), ("http://api/bad", 2, "HTTP 503"),
                    ("http://api/ok", 1, None), ("http://api/ok", 2, None)]


@pytest.mark.parametrize("limit, pages, error", [(None, 1001, None), (3, 4, "stopped at the limit of 3 pages")])
def test_paging_has_no_silent_end(spark, limit, pages, error):
    def answer(url, params, *args, **kwargs):
        return 200, "application/json", '{"data": [{"id": 1}], "pagination": {"total_pages": 1001}}'

    rows = paginated_fetch(spark.createDataFrame([("http://shop.example.com/users",)], "endpoint string"), answer, max_pages=limit).collect()
    assert len(rows) == pages and max(rows, key=lambda r: r["page"])["error"] == error
