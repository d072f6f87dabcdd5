from pyspark.sql import types as T

from ledgerline.operators.quality import check_foreign_keys, conform_not_null, validate_data
from ledgerline.sources.rest import fetch_with_retries

RESP = "response_id long, run_id string, endpoint string, page int, attempt int, status int, body string"


def test_allowed_values_fail_nulls_and_list_offenders(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,), ("c",)], "c string")
    _, report = validate_data(df, {"c": {"allowed_values": ["a"], "not_null": True}})
    rows = {r["check"]: r for r in report.collect()}
    assert rows["allowed_values_check"]["failed_count"] == 3
    assert rows["allowed_values_check"]["invalid_values"] == ["b", "c", None]
    assert rows["null_check"]["null_percentage"] == 25.0


def test_range_check_lets_nulls_pass(spark):
    df = spark.createDataFrame([(1,), (50,), (None,)], "v int")
    _, report = validate_data(df, {"v": {"range": [1, 10]}})
    assert report.first()["failed_count"] == 1


def test_conform_reason_names_first_null_column(spark):
    df = spark.createDataFrame([(None, None), ("s", None), ("s", 1)], "a string, b int")
    rows = conform_not_null(df, ["a", "b"]).collect()
    assert [(r["valid"], r["reason"]) for r in rows] == [(False, "null a"), (False, "null b"), (True, None)]


def test_foreign_keys_count_rows_per_missing_value(spark):
    sales = spark.createDataFrame([("u1",), ("u9",), ("u9",), (None,)], "user_id string")
    users = spark.createDataFrame([("u1",)], "user_id string")
    rows = check_foreign_keys(sales, [("user_id", users, "user_id")]).collect()
    assert [(r["value"], r["sales_rows"]) for r in rows] == [("u9", 2)]


def test_fetch_retries_then_gives_up():
    calls = []

    def transport(url, params, headers, timeout):
        calls.append(headers.get("Authorization"))
        return 503, "text/html", "busy"

    attempts, status, _, _, error = fetch_with_retries(transport, "http://x", {}, token="t0k",
                                                       sleep=lambda s: None)
    assert (attempts, status, error) == (3, 503, "HTTP 503") and calls == ["Bearer t0k"] * 3


def test_header_standardize_matches_python(spark, sf001):
    import csv
    import io
    import os
    import re

    import duckdb

    from ledgerline.plans.files import run_header_standardize

    got = {(r["file_id"], r["position"]): (r["header"], r["column_name"], r["collides"])
           for r in run_header_standardize(spark, sf001).collect()}
    path = os.path.join(sf001, "landed_files.parquet")
    want = {}
    for fid, content in duckdb.sql(
            f"select file_id, content from '{path}' where file_format = 'csv' and content <> ''").fetchall():
        line = content.split("\n", 1)[0]
        line = line[1:] if line.startswith("\ufeff") else line
        line = line[:-1] if line.endswith("\r") else line
        fields = next(csv.reader(io.StringIO(line))) if line else []
        names = [re.sub(r"[^A-Za-z0-9_]", "_", f).lower().strip("_") for f in fields]
        for i, (f, n) in enumerate(zip(fields, names)):
            want[(fid, i + 1)] = (f, n, names.count(n) > 1)
    assert got == want


def _python_paged_runs(path, suffix, list_key, meta_key):
    """Run rules in plain Python over the recorded responses."""
    import json

    import duckdb

    rows = duckdb.sql(f"select distinct response_id, run_id, endpoint, page, attempt, status, body "
                      f"from '{path}' where page is not null").fetchall()
    runs = {}
    for rid, run, ep, page, attempt, status, body in rows:
        if not ep.endswith(suffix):
            continue
        runs.setdefault(run, {"pages": set(), "ok": {}})
        runs[run]["pages"].add(page)
        if status == 200 and (page not in runs[run]["ok"] or attempt < runs[run]["ok"][page][0]):
            runs[run]["ok"][page] = (attempt, body)
    out = set()
    for run, info in runs.items():
        parsed = {}
        for page, (_a, body) in info["ok"].items():
            try:
                doc = json.loads(body)
            except (TypeError, ValueError):
                continue
            if isinstance(doc, dict) and isinstance(doc.get(list_key), list):
                parsed[page] = doc
        empties = [p for p, d in parsed.items() if not d[list_key]]
        totals = [d.get(meta_key, {}).get("total_pages") for d in parsed.values()]
        totals = [t for t in totals if t is not None]
        bounds = ([min(empties) - 1] if empties else []) + ([min(totals)] if totals else [])
        k = min(bounds) if bounds else max(info["pages"])
        if all(p in parsed for p in range(1, k + 1)):
            for p in range(1, k + 1):
                for i, rec in enumerate(parsed[p][list_key]):
                    out.add((run, p, i, json.dumps(rec, sort_keys=True)))
    return out
