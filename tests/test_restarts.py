"""Stopped and restarted loads end in the same table as one batch load."""

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans.etl import incremental_sales_load, run_sales_etl, sales_etl
from ledgerline.sinks.warehouse import Warehouse
from ledgerline.sources.tables import read_table
from ledgerline.streaming.sales import DAILY_TABLE, PURCHASES_SCHEMA, _apply_batch, daily_revenue_view, stream_sales


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def stopped(*args, **kwargs):
    raise OSError("stopped")


def test_incremental_load_resumes_after_a_stop(spark, sf0001, scratch, monkeypatch):
    purchases = read_table(spark, sf0001, "purchases")
    wh = Warehouse(spark, f"{scratch}/inc")
    days = sorted(r["d"] for r in purchases.select(F.to_date("extraction_timestamp").alias("d")).distinct().collect())
    purchases = purchases.where(F.to_date("extraction_timestamp") <= days[11])
    incremental_sales_load(spark, wh, purchases, stop_after=3)
    assert wh.note("raw_data.sales", "loaded_until") == days[2].isoformat()
    with pytest.raises(OSError), monkeypatch.context() as patch:
        patch.setattr(wh, "_publish", stopped)
        incremental_sales_load(spark, wh, purchases)
    final = incremental_sales_load(spark, Warehouse(spark, f"{scratch}/inc"), purchases)
    assert _same(final, sales_etl(spark, Warehouse(spark, f"{scratch}/batch"), purchases))
    version = wh.metadata("raw_data.sales")["version"]
    incremental_sales_load(spark, wh, purchases)
    assert wh.metadata("raw_data.sales")["version"] == version


def test_sparse_columns_are_decided_over_the_whole_input(spark, scratch):
    rows = [(f"s{i}", None if i < 3 else 1, Decimal("1.00"), "f", dt.datetime(2024, 1, 1 + i // 3)) for i in range(9)]
    purchases = spark.createDataFrame(
        rows, "sale_id string, quantity int, total_amount decimal(10,2), source_file string, extraction_timestamp timestamp_ntz")
    final = incremental_sales_load(spark, Warehouse(spark, f"{scratch}/inc"), purchases)
    assert "quantity" in final.columns and final.count() == 6
    assert _same(final, sales_etl(spark, Warehouse(spark, f"{scratch}/batch"), purchases))


def test_stream_restart_converges_to_the_batch_load(spark, sf0001, scratch):
    purchases = read_table(spark, sf0001, "purchases")
    landing = f"{scratch}/landing"
    # arrival order: three files cut by extraction time
    days = sorted(r["d"] for r in purchases.select(F.to_date("extraction_timestamp").alias("d")).distinct().collect())
    edges = [days[len(days) // 3], days[2 * len(days) // 3]]
    parts = [F.to_date("extraction_timestamp") < edges[0],
             (F.to_date("extraction_timestamp") >= edges[0]) & (F.to_date("extraction_timestamp") < edges[1]),
             F.to_date("extraction_timestamp") >= edges[1]]
    for i, cond in enumerate(parts):
        purchases.where(cond).coalesce(1).write.parquet(f"{landing}/part-{i}")
        for f in glob.glob(f"{landing}/part-{i}/*.parquet"):
            os.utime(f, (1_000_000 + i, 1_000_000 + i))
    wh = Warehouse(spark, f"{scratch}/stream")
    stream_sales(spark, wh, f"{landing}/*", f"{scratch}/ckpt", max_batches=1)
    stream_sales(spark, wh, f"{landing}/*", f"{scratch}/ckpt")
    expected = run_sales_etl(spark, sf0001, f"{scratch}/batch")
    assert _same(wh.read("raw_data.sales"), expected)
    daily = expected.groupBy(F.col("sale_date").alias("date")).agg(
        F.count(F.lit(1)).alias("total_sales"), F.sum("total_amount").cast("decimal(20,2)").alias("total_revenue"))
    assert _same(daily_revenue_view(wh), daily)


def test_replay_after_a_stop_between_sales_and_daily_figures_moves_the_sale(spark, scratch, monkeypatch):
    def batch(day, extracted):
        return spark.createDataFrame([("s1", "u", "p", 1, Decimal("5.00"), Decimal("5.00"), dt.date(2024, 1, day), "shop",
                                       "card", "f.csv", dt.datetime(2024, 2, extracted))], PURCHASES_SCHEMA)

    wh = Warehouse(spark, f"{scratch}/moved")
    apply = _apply_batch(wh, "raw_data.sales", DAILY_TABLE)
    apply(batch(1, 1), 0)
    upsert = Warehouse.upsert

    def stopped(self, df, table, *args, **kwargs):
        if table == DAILY_TABLE:
            raise RuntimeError("stopped")
        return upsert(self, df, table, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "upsert", stopped)
        with pytest.raises(RuntimeError):
            apply(batch(2, 2), 1)
    apply(batch(2, 2), 1)
    assert [(r["date"], r["total_sales"]) for r in daily_revenue_view(wh).collect()] == [(dt.date(2024, 1, 2), 1)]


def test_a_stream_without_daily_figures_leaves_stored_sales_in_place(spark, scratch):
    # Invented sales; the second batch holds a correction, an older version and a new sale.
    def batch(*rows):
        return spark.createDataFrame([(s, "u", "p", 1, Decimal(a), Decimal(a), dt.date(2024, 1, 1), "x", "Cash", "f", dt.datetime(2024, 1, d)) for s, a, d in rows], PURCHASES_SCHEMA)

    wh, table = Warehouse(spark, f"{scratch}/wh"), "raw_data.sales"
    apply = _apply_batch(wh, table, None)
    first, second = batch(("a", "1", 2), ("a", "1", 2), ("b", "2", 5)), batch(("a", "3", 4), ("b", "4", 3), ("c", "5", 4))
    apply(first, 0)
    stored = wh.metadata(table)["data"]
    for _ in range(2):  # the second time as a replay after a stop
        apply(second, 1)
        assert wh.metadata(table)["data"][:len(stored)] == stored
        assert {(r["sale_id"], int(r["total_amount"])) for r in wh.read(table).collect()} == {("a", 3), ("b", 2), ("c", 5)}
        assert wh.row_count(table) == 3
    wh.settle(table)
    assert wh.metadata(table)["latest"] is None and wh.row_count(table) == 3
    assert sum(spark.read.parquet(f"{scratch}/wh/{p['path']}").count() for p in wh.metadata(table)["data"]) == 3
