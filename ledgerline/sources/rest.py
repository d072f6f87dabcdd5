"""REST requests fetched on the executors, with timeout, bearer token and retries.

A table of requests (one row each) is fetched with `mapInPandas`, so the work is
spread over tasks; `max_partitions` caps the parallelism to respect an API's rate
limits. The transport can be replaced; the default speaks HTTP with urllib.
"""

from __future__ import annotations

import itertools
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.runtime import ship_package

RETRY_STATUSES = {429, 500, 502, 503, 504}

FETCH_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

Transport = Callable[[str, dict, dict, float], tuple[int, str, str]]


def http_transport(url: str, params: dict, headers: dict, timeout: float) -> tuple[int, str, str]:
    """GET with query parameters; returns (status, content type, body text)."""
    full = url + ("?" + urllib.parse.urlencode(params) if params else "")
    req = urllib.request.Request(full, headers=headers, method="GET")
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            raw = resp.read()
            return resp.status, resp.headers.get("Content-Type", ""), raw.decode("utf-8", "replace")
    except urllib.error.HTTPError as exc:
        raw = exc.read() if exc.fp else b""
        return exc.code, exc.headers.get("Content-Type", "") if exc.headers else "", raw.decode("utf-8", "replace")


def fetch_with_retries(transport: Transport, url: str, params: dict, token: str | None = None,
                       timeout: float = 30.0, retries: int = 3, waits=(1.0, 2.0),
                       sleep: Callable[[float], None] = time.sleep):
    """Try a request up to `retries` times; 429, 5xx and transport errors are retried.

    Returns (attempts, status, content_type, body, error); `error` is set when the
    last attempt did not succeed.
    """
    headers = {"Accept": "application/json"}
    if token:
        headers["Authorization"] = f"Bearer {token}"
    status, ctype, body, error = None, None, None, None
    for attempt in range(1, retries + 1):
        try:
            status, ctype, body = transport(url, params, headers, timeout)
            error = None
            if status not in RETRY_STATUSES:
                return attempt, status, ctype, body, None if status < 400 else f"HTTP {status}"
            error = f"HTTP {status}"
        except Exception as exc:
            status, ctype, body, error = None, None, None, f"{type(exc).__name__}: {exc}"
        if attempt < retries:
            sleep(waits[min(attempt - 1, len(waits) - 1)])
    return retries, status, ctype, body, error


def rest_fetch(requests: DataFrame, transport: Transport | None = None, token: str | None = None,
               timeout: float = 30.0, retries: int = 3, waits=(1.0, 2.0),
               max_partitions: int | None = None, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Fetch each request row (`request_id`, `endpoint`, `params` JSON text, `page`).

    The token never enters the plan text: it travels inside the task closure only.
    """
    transport = transport or http_transport
    ship_package(requests.sparkSession)
    if max_partitions:
        requests = requests.repartition(max_partitions, "request_id")

    def run(batches):
        for pdf in batches:
            out = []
            for rec in pdf.itertuples(index=False):
                params = json.loads(rec.params) if isinstance(rec.params, str) and rec.params else {}
                attempts, status, ctype, body, error = fetch_with_retries(
                    transport, rec.endpoint, params, token, timeout, retries, waits, sleep)
                out.append((rec.request_id, rec.endpoint, None if pd.isna(rec.page) else int(rec.page),
                            attempts, status, ctype, body, error))
            yield pd.DataFrame(out, columns=FETCH_SCHEMA.fieldNames()).astype(
                {"page": "Int32", "attempts": "Int32", "status": "Int32"})

    cols = requests.select(F.col("request_id").cast("string"), "endpoint", "params",
                           F.col("page").cast("int"))
    return cols.mapInPandas(run, FETCH_SCHEMA)


PAGE_SCHEMA = T.StructType([
    T.StructField("endpoint", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])


def _page_items(body: str):
    """(records, total_pages) of a page body, whatever the envelope."""
    data = json.loads(body)
    if isinstance(data, list):
        return data, None
    records = data.get("data", data.get("results"))
    meta = data.get("pagination") or data.get("meta") or {}
    return (records if isinstance(records, list) else None), meta.get("total_pages")


def paginated_fetch(endpoints: DataFrame, transport: Transport | None = None, token: str | None = None,
                    page_param: str = "page", size_param: str = "limit", page_size: int = 100,
                    max_pages: int | None = None, sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Walk each endpoint page by page from page 1, one endpoint per group.

    Stops at an empty page or at the reported page count. A page that fails all its
    attempts ends the walk with an error row, and so does the page after `max_pages`
    where a caller sets that limit: no result is cut silently. Endpoints run in
    parallel across tasks.
    """
    transport = transport or http_transport
    ship_package(endpoints.sparkSession)

    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        url = pdf["endpoint"].iloc[0]
        out = []
        for page in itertools.count(1):
            if max_pages is not None and page > max_pages:
                out.append((url, page, None, None, f"stopped at the limit of {max_pages} pages"))
                break
            params = {page_param: page, size_param: page_size}
            _attempts, status, _ctype, body, error = fetch_with_retries(transport, url, params, token, sleep=sleep)
            if error:
                out.append((url, page, status, body, error))
                break
            try:
                records, total = _page_items(body)
            except (ValueError, AttributeError) as exc:
                out.append((url, page, status, body, f"unreadable page: {exc}"))
                break
            if not records:
                break
            out.append((url, page, status, body, None))
            if total is not None and page >= int(total):
                break
        return pd.DataFrame(out, columns=PAGE_SCHEMA.fieldNames()).astype({"page": "Int32", "status": "Int32"})

    return endpoints.select("endpoint").distinct().groupBy("endpoint").applyInPandas(walk, PAGE_SCHEMA)
