"""Product versions, rollbacks, the processed sales table, and jobs that stop midway."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.union import union_by_name
from ledgerline.plans import jobs
from ledgerline.plans.approx import approx_daily_unique_customers
from ledgerline.plans.etl import SALES_TABLE, run_product_change_upsert, sales_etl, transform_products, transform_sales
from ledgerline.plans.versions import product_history, rollback_sales, run_product_history
from ledgerline.sinks.warehouse import Warehouse
from ledgerline.sources.tables import read_table


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_product_history_by_hand(spark, sf0001):
    day = lambda n: dt.datetime(2024, 1, n)
    catalog = spark.createDataFrame([("A", "a0"), ("B", "b0")], "product_id string, name string")
    changes = spark.createDataFrame([(3, "A", "a3", day(2)), (2, "A", "a2", day(2)), (3, "A", "a3", day(2)), (5, "A", None, day(1)), (6, "C", "c", day(3)),
                                     (7, None, "x", day(3))], "change_id long, product_id string, name string, change_ts timestamp_ntz")
    fill = lambda df: df.selectExpr("*", "name as category", "1.5 as price", "name as brand", "date'2024-01-01' as updated_date")
    versions, rejects = product_history(fill(catalog), fill(changes))
    got = sorted(map(tuple, versions.select("product_id", "version", "name", "valid_from", "valid_to", "is_current").collect()))
    assert got == [("A", 0, "a0", None, day(1), False), ("A", 1, None, day(1), day(2), False), ("A", 2, "a3", day(2), None, True),
                   ("B", 0, "b0", None, None, True), ("C", 1, "c", day(3), None, True)]
    assert rejects.count() == 1
    columns = ["product_id", "name", "category", "price", "brand", "updated_date"]
    assert same(run_product_history(spark, sf0001).where("is_current").select(columns), run_product_change_upsert(spark, sf0001).select(columns))


def test_rollback_equals_a_load_without_the_faulty_extracts(spark, sf0001, scratch):
    purchases = read_table(spark, sf0001, "purchases")
    start, end = dt.datetime(2024, 3, 1), dt.datetime(2024, 9, 1)
    faulty = F.col("extraction_timestamp").between(F.lit(start).cast("timestamp_ntz"), F.lit(end - dt.timedelta(microseconds=1)).cast("timestamp_ntz"))
    wh = Warehouse(spark, scratch)
    before = {r["sale_id"]: r["total_amount"] for r in sales_etl(spark, wh, purchases).collect()}
    report = {r["sale_id"]: tuple(r)[1:] for r in rollback_sales(wh, purchases, start, end).collect()}
    after = {r["sale_id"]: r["total_amount"] for r in wh.read(SALES_TABLE).collect()}
    assert same(wh.read(SALES_TABLE), transform_sales(purchases.where(~faulty)))
    gone = {s: ("removed", a, None) for s, a in before.items() if s not in after}
    assert {s: r for s, r in report.items() if r[0] == "removed"} == gone and gone
    assert all(r == ("restored", before[s], after[s]) for s, r in report.items() if s not in gone)
    version = wh.metadata(SALES_TABLE)["version"]
    assert rollback_sales(wh, purchases, start, end).count() == 0 and wh.metadata(SALES_TABLE)["version"] == version


def test_a_refresh_continues_after_the_last_finished_step(spark, sf0001, scratch, monkeypatch):
    wh, seen = Warehouse(spark, scratch), []
    monkeypatch.setattr(jobs, "quality_gate", lambda *tables: seen.append("gate"))
    users, products = jobs.etl.users_etl, jobs.etl.transform_products

    def fail(*args, **kwargs):
        raise OSError("stopped")

    monkeypatch.setattr(jobs.etl, "users_etl", lambda *args: seen.append("users") or users(*args))
    monkeypatch.setattr(jobs.etl, "transform_products", fail)
    with pytest.raises(RuntimeError, match="products_etl: stopped"):
        jobs.warehouse_refresh(spark, wh, sf0001, run_id="r")
    log = wh.read(jobs.JOB_LOG_TABLE).first()
    read = sum(read_table(spark, sf0001, t).count() for t in ("shop_users", "shop_products"))
    assert (log["status"], log["records_processed"]) == ("partial_success", read)
    monkeypatch.setattr(jobs.etl, "transform_products", products)
    steps = [r["step"] for r in jobs.warehouse_refresh(spark, wh, sf0001, run_id="r").collect()]
    assert sorted(steps) == ["mart_refresh", "products_etl", "quality_gate", "sales_etl", "users_etl", "warehouse_init"]
    assert seen == ["users", "gate"]


def test_union_keeps_decimals_numeric(spark):
    money = spark.createDataFrame([(Decimal("1.25"),)], "v decimal(10,2)")
    whole, real = spark.createDataFrame([(7,)], "v int"), spark.createDataFrame([(0.5,)], "v double")
    assert dict(union_by_name([money, whole]).dtypes)["v"] == dict(union_by_name([whole, money]).dtypes)["v"] == "decimal(12,2)"
    assert sorted(r["v"] for r in union_by_name([money, whole]).collect()) == [Decimal("1.25"), Decimal("7.00")]
    assert dict(union_by_name([money, real]).dtypes)["v"] == "double"


def test_approximate_customers_are_within_five_percent(spark, sf0001):
    sales = transform_sales(read_table(spark, sf0001, "purchases"))
    exact = {r["sale_date"]: r["n"] for r in sales.groupBy("sale_date").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert all(abs(r["approx_customers"] - exact[r["date"]]) <= 0.05 * exact[r["date"]] for r in approx_daily_unique_customers(sales).collect())
