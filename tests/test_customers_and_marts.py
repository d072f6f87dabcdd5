"""Merged accounts, purchase histories, the sales cube, and marts updated by what changed."""

import datetime as dt
import itertools
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerline.operators.aggregate import aggregate_data
from ledgerline.operators.components import connected_components
from ledgerline.plans import mart_updates, marts
from ledgerline.plans.customers import customer_timeline, run_customer_timeline, run_unified_customers, unified_customers, valid_orders
from ledgerline.plans.etl import complete_sales, latest_sales, transform_products, transform_sales, transform_users
from ledgerline.runtime import written_once
from ledgerline.sinks.warehouse import Warehouse
from ledgerline.sources.tables import read_table


def brute_components(links):
    group = {}
    for a, b in links:
        if a is None or b is None or a == b:
            continue
        merged = group.get(a, {a}) | group.get(b, {b})
        for x in merged:
            group[x] = merged
    return {x: min(g) for x, g in group.items()}


def test_components_equal_a_plain_search(spark):
    rng = random.Random(5)
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(60)]
    star = [("hub", f"s{i}") for i in range(40)]
    loose = [(f"r{rng.randrange(80)}", f"r{rng.randrange(80)}") for _ in range(60)]
    links = chain + star + loose + [(None, "x"), ("y", None), ("z", "z"), ("hub", "s1")]
    rng.shuffle(links)
    got = connected_components(spark.createDataFrame(links, "p string, q string")).collect()
    assert len(got) == len({r["node"] for r in got})
    assert {r["node"]: r["component"] for r in got} == brute_components(links)
    assert connected_components(spark.createDataFrame([], "p string, q string")).count() == 0


def test_accounts_linked_through_others_are_one_customer(spark):
    # Invented accounts.
    users = spark.createDataFrame([("b", "X@a.com "), ("c", "x@A.com"), ("c", "y@a.com"), ("a", "y@a.com"), ("d", None), ("e", " "), ("f", ""), ("a", "y@a.com")],
                                  "user_id string, email string")
    sales = spark.createDataFrame([("b", Decimal("1.50")), ("a", Decimal("2.00")), ("d", Decimal("4.00")), ("gone", Decimal("9.00"))],
                                  "user_id string, total_amount decimal(10,2)")
    got = sorted(map(tuple, unified_customers(users, sales).collect()))
    assert got == [("a", "a", 3, Decimal("3.50")), ("b", "a", 3, Decimal("3.50")), ("c", "a", 3, Decimal("3.50")), ("d", "d", 1, Decimal("4.00")),
                   ("e", "e", 1, Decimal("0.00")), ("f", "f", 1, Decimal("0.00"))]


def test_unified_customers_equal_a_plain_search(spark, sf0001):
    users = [(r["user_id"], r["email"]) for r in read_table(spark, sf0001, "shop_users").collect()]
    links = [(f"user {u}", f"email {e.strip().lower()}") for u, e in users if e and e.strip()]
    groups = brute_components(links)
    members = defaultdict(set)
    for u, _ in users:
        members[groups.get(f"user {u}", u)].add(u)
    want = {u: (min(m), len(m)) for m in members.values() for u in m}
    assert {r["user_id"]: (r["customer_id"], r["accounts"]) for r in run_unified_customers(spark, sf0001).collect()} == want


def test_timeline_numbers_both_channels(spark):
    # Invented orders and sales.
    orders = spark.createDataFrame([
        (1, 0, "o1", (7, "x"), 1.005, "EUR", "2024-01-02 10:00:00"), (2, 0, "o1", (7, "x"), 2.345, "EUR", "2024-01-02T09:00:00Z"),
        (2, 1, "o2", (7, "x"), None, None, "2024-01-01"), (2, 2, None, (7, "x"), 1.0, "EUR", "2024-01-01"), (2, 3, "o3", None, 1.0, "EUR", "2024-01-01"),
        (2, 4, "o4", (7, "x"), 1.0, "EUR", "2024-02-30"), (2, 5, "o5", (7, "x"), 1.0, "EUR", None)],
        "response_id long, position int, order_id string, customer struct<id:bigint,tier:string>, amount double, currency string, placed_at string")
    sales = spark.createDataFrame([("s2", "7", dt.date(2024, 1, 2), Decimal("5.00")), ("s1", "7", dt.date(2024, 1, 2), Decimal("6.00")),
                                   ("s3", "U", dt.date(2024, 1, 2), Decimal("7.00"))],
                                  "sale_id string, user_id string, sale_date date, total_amount decimal(10,2)")
    good, rejects = valid_orders(orders)
    assert rejects.count() == 4
    got = {r["transaction_id"]: (r["purchase_number"], r["amount"]) for r in customer_timeline(sales, good).collect()}
    assert got == {"o2": (1, None), "o1": (2, Decimal("2.35")), "s1": (3, Decimal("6.00")), "s2": (4, Decimal("5.00")), "s3": (1, Decimal("7.00"))}


def test_timeline_holds_every_sale_in_order(spark, sf0001):
    rows = run_customer_timeline(spark, sf0001).collect()
    assert sum(r["channel"] == "shop" for r in rows) == transform_sales(read_table(spark, sf0001, "purchases")).count()
    per_user = defaultdict(list)
    for r in rows:
        per_user[r["user_id"]].append(((r["purchase_date"], r["channel"], r["transaction_id"]), r["purchase_number"]))
    assert all([n for _, n in sorted(found)] == list(range(1, len(found) + 1)) for found in per_user.values())
    assert {r["channel"] for r in rows} == {"shop", "api"}


def test_first_and_last_need_an_order(spark):
    df = spark.createDataFrame([("a", 2, "y"), ("a", 1, None), ("a", 3, None), ("a", 4, "z"), ("b", 1, None)], "k string, t int, v string")
    got = aggregate_data(df, "k", {"v": ["first", "last"]}, order_by="t").collect()
    assert [tuple(r) for r in got] == [("a", "y", "z"), ("b", None, None)]
    with pytest.raises(ValueError, match="order_by"):
        aggregate_data(df, "k", {"v": "first"})


def test_updated_marts_equal_a_full_refresh(spark, sf0001, scratch):
    since, first, second = dt.datetime(2024, 10, 1), dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    inputs = [f(read_table(spark, sf0001, t)) for f, t in
              ((transform_users, "shop_users"), (transform_products, "shop_products"), (complete_sales, "purchases"))]
    with written_once(spark, *inputs) as (users, products, extracts):
        updated, full = Warehouse(spark, f"{scratch}/updated"), Warehouse(spark, f"{scratch}/full")
        earlier = latest_sales(extracts.where(f"extraction_timestamp < timestamp_ntz'{since}'"))
        for wh in (updated, full):
            marts.mart_refresh(spark, wh, users, products, earlier, run_ts=first)
        stored = {t: {r[0]: r for r in full.read(t).collect()} for t in (marts.USER_MART, marts.PRODUCT_MART, marts.DAILY_MART)}
        marts.mart_refresh(spark, full, users, products, latest_sales(extracts), run_ts=second)
        report = mart_updates.update_marts(updated, users, products, extracts, since, run_ts=second).collect()
        want = {}
        for table, before in stored.items():
            now = {r[0]: r for r in updated.read(table).collect()}
            complete = {r[0]: r for r in full.read(table).collect()}
            assert {k: r[:-1] for k, r in now.items()} == {k: r[:-1] for k, r in complete.items()}
            changed = {k for k, r in now.items() if k not in before or r[:-1] != before[k][:-1]}
            assert {k for k, r in now.items() if r["processing_date"] == second} == changed and changed
            revenue = "total_spent" if table == marts.USER_MART else "total_revenue"
            for k in changed:
                old = before.get(k)
                want[table.split(".")[1], str(k)] = ("updated" if old else "inserted", old and old[revenue], now[k][revenue])
        assert {(r["mart"], r["row_key"]): tuple(r)[2:] for r in report} == want and len(report) == len(want)
        versions = {t: updated.metadata(t)["version"] for t in stored}
        assert mart_updates.update_marts(updated, users, products, extracts, since).count() == 0
        assert {t: updated.metadata(t)["version"] for t in stored} == versions


def test_marts_are_filled_from_sales_chosen_once(spark, sf0001, monkeypatch):
    plans, fill = [], mart_updates.mart_refresh

    def watched(spark, warehouse, users, products, sales):
        plans.append(sales._jdf.queryExecution().optimizedPlan().toString())
        return fill(spark, warehouse, users, products, sales)

    monkeypatch.setattr(mart_updates, "mart_refresh", watched)
    mart_updates.run_mart_delta_refresh(spark, sf0001)
    assert len(plans) == 1 and "Window" not in plans[0]


def test_marts_are_filled_from_the_columns_they_read(spark, sf0001, monkeypatch):
    handed, fill = [], marts.mart_refresh

    def watched(spark, warehouse, users, products, sales):
        handed.append(sales.columns)
        return fill(spark, warehouse, users, products, sales)

    monkeypatch.setattr(marts, "mart_refresh", watched)
    rows = {r["mart"]: (r["rows_upserted"], r["rows_after"]) for r in marts.run_mart_refresh(spark, sf0001).collect()}
    assert handed == [["user_id", "product_id", "total_amount", "sale_date", "store_location"]]
    assert rows.keys() == {"user_analytics", "product_analytics", "sales_analytics"} and all(new == stored > 0 for new, stored in rows.values())


def test_marts_move_sales_once_per_figure(spark):
    products = spark.createDataFrame([], "product_id string, category string")
    sales = spark.createDataFrame([], "user_id string, product_id string, sale_date date, store_location string, total_amount decimal(10,2)")
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    aggregates = [line for line in plan(marts.product_analytics(products, sales)) if "Aggregate [" in line]
    assert not any("collect_set" in line and "user_id" in line for line in aggregates)
    counted = [line for line in plan(marts._category_sales(sales, products, "user_id")) if "Aggregate [" in line]
    assert len(counted) == 1
