"""Predictions against simple ones on the month they predict, and what published sales give away."""

import datetime as dt
import hashlib
import hmac
import re
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ledgerline.plans.etl import transform_sales, transform_users
from ledgerline.plans.predictions import recommend_products, repurchase_propensity, run_product_recommendations, run_repurchase_propensity
from ledgerline.plans.published import public_sales, pseudonym, run_public_sales
from ledgerline.sources.tables import read_table

CUTOFF = dt.date(2024, 12, 1)
END = CUTOFF + dt.timedelta(31)


@pytest.fixture(scope="module")
def history(spark, sf001):
    return transform_sales(read_table(spark, sf001, "purchases")).select("user_id", "product_id", "sale_date").collect()


def ordered_share(scores, buyers):
    """Share of (buyer, other) pairs in which the buyer scores higher; equal counts half."""
    higher = others = 0
    ties = Counter((s, u in buyers) for u, s in scores.items())
    for score in sorted(set(scores.values())):
        higher += ties[score, True] * (others + ties[score, False] / 2)
        others += ties[score, False]
    return higher / (others * (len(scores) - others))


def test_propensity_ranks_as_well_as_the_number_of_sales(spark, sf001, history):
    sales = Counter(r["user_id"] for r in history if r["sale_date"] < CUTOFF)
    buyers = {r["user_id"] for r in history if CUTOFF <= r["sale_date"] < END}
    got = {r["user_id"]: r["probability"] for r in run_repurchase_propensity(spark, sf001).collect()}
    assert got.keys() == sales.keys() and all(0 <= p <= 1 for p in got.values())
    assert ordered_share(got, buyers) >= ordered_share(sales, buyers) - 0.02
    assert abs(sum(got.values()) / len(buyers & sales.keys()) - 1) < 0.35


def test_later_sales_do_not_change_predictions(spark):
    # Invented sales: all in the last days before the cutoff, so there is no earlier month to learn from.
    rows = [("a", "p", CUTOFF - dt.timedelta(1)), ("a", "q", CUTOFF - dt.timedelta(2)), ("b", "p", CUTOFF - dt.timedelta(3))]
    later = [("b", "z", CUTOFF), ("c", "z", END)]
    schema = "user_id string, product_id string, sale_date date"
    for frame in (spark.createDataFrame(rows, schema), spark.createDataFrame(rows + later, schema)):
        chance = {r["user_id"]: r["probability"] for r in repurchase_propensity(frame).collect()}
        assert chance.keys() == {"a", "b"} and 1 > chance["a"] > chance["b"] > 0
        assert sorted(map(tuple, recommend_products(frame).select("user_id", "product_id").collect())) == [
            ("a", "p"), ("a", "q"), ("b", "p"), ("b", "q")]
    none = spark.createDataFrame([], schema)
    assert repurchase_propensity(none).count() == recommend_products(none).count() == 0


def test_propensity_works_in_a_session_that_has_observed_a_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("rows")).collect()
    assert seen.get == {"rows": 3}
    # Invented sales: "a" buys every 20 days, "b" bought twice long ago.
    rows = [("a", CUTOFF - dt.timedelta(20 * k)) for k in range(1, 12)] + [("b", CUTOFF - dt.timedelta(k)) for k in (200, 210)]
    chance = dict(map(tuple, repurchase_propensity(spark.createDataFrame(rows, "user_id string, sale_date date")).collect()))
    assert chance.keys() == {"a", "b"} and 1 >= chance["a"] > 0.5 > chance["b"] >= 0


def test_recommendations_hit_nearly_as_often_as_best_sellers(spark, sf001, history):
    known = {r["user_id"] for r in history if r["sale_date"] < CUTOFF}
    best = [p for p, _ in Counter(r["product_id"] for r in history if r["sale_date"] < CUTOFF).most_common(10)]
    bought = {(r["user_id"], r["product_id"]) for r in history if CUTOFF <= r["sale_date"] < END and r["user_id"] in known}
    rows = run_product_recommendations(spark, sf001).collect()
    assert {(r["user_id"], r["rank"]) for r in rows} == {(u, k) for u in known for k in range(1, 11)}
    given = {(r["user_id"], r["product_id"]) for r in rows}
    assert len(given) == len(rows) and len(given & bought) >= 0.85 * sum(p in best for _, p in bought)


def test_recommendations_stay_within_a_group_of_customers(spark):
    # Invented customers: a large group and small ones, each with products of its own.
    sizes = [2000] + [100] * 12
    day = CUTOFF - dt.timedelta(40)
    rows = [(f"g{g}c{c}", f"g{g}p{(c * 7 + k * k) % 20}", day) for g, size in enumerate(sizes) for c in range(size) for k in range(7)]
    got = recommend_products(spark.createDataFrame(rows, "user_id string, product_id string, sale_date date")).collect()
    own = sum(r["user_id"].split("c")[0] == r["product_id"].split("p")[0] for r in got)
    assert len(got) == 10 * sum(sizes) and own >= 0.99 * len(got)


def test_recommendations_reach_customers_as_lists(spark, capsys):
    # Invented sales.
    rows = [(f"c{c}", f"p{(c + k) % 5}", CUTOFF - dt.timedelta(9)) for c in range(6) for k in range(3)]
    recommend_products(spark.createDataFrame(rows, "user_id string, product_id string, sale_date date")).explain()
    plan = capsys.readouterr().out
    assert "REPARTITION_BY_NUM" in plan and not re.search(r"hashpartitioning\(user_id#\d+, product", plan)


@pytest.mark.parametrize("secret", ["", "made-up secret", "ü" * 50])
def test_pseudonyms_are_keyed_hashes(spark, secret):
    ids = ["1", "01", "", " 1", "ß\n"]
    got = spark.createDataFrame([(i,) for i in ids], "id string").select("id", pseudonym("id", secret).alias("p")).collect()
    assert {r["id"]: r["p"] for r in got} == {i: hmac.new(secret.encode(), i.encode(), hashlib.sha256).hexdigest() for i in ids}


def test_published_sales_show_only_shared_traits(spark, sf001):
    sales = transform_sales(read_table(spark, sf001, "purchases")).collect()
    users = {r["user_id"]: r for r in transform_users(read_table(spark, sf001, "shop_users")).collect()}
    bands = ["18-24", "25-34", "35-44", "45-54", "55+"]
    traits = {u: (bands[min(max((users[u]["age"] - 15) // 10, 0), 4)], users[u]["location"]) for u in {r["user_id"] for r in sales} & users.keys()}
    common = Counter(traits.values())
    owner = {r["sale_id"]: r["user_id"] for r in sales}
    rows = run_public_sales(spark, sf001, secret="made-up secret").collect()
    assert len(rows) == len(sales) == len({r["sale_id"] for r in rows})
    for r in rows:
        own = traits.get(owner[r["sale_id"]])
        assert (r["age_group"], r["user_location"]) == (own if common[own] >= 10 else (None, None))
    assert len({(owner[r["sale_id"]], r["customer"]) for r in rows}) == len({r["customer"] for r in rows}) == len(set(owner.values()))
    assert public_sales(spark.createDataFrame(sales[:0], read_table(spark, sf001, "purchases").schema), read_table(spark, sf001, "shop_users"), "x").count() == 0
