"""What customers will do next month: who buys again, and which products they are likely to buy.

Both learn from sales before a cutoff only, so past months can show how good they are.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.plans.etl import transform_sales
from ledgerline.runtime import stage
from ledgerline.sources.tables import read_table

DEFAULT_CUTOFF = _dt.date(2024, 12, 1)

#: Days that a prediction looks ahead.
HORIZON = 31

#: Past months that the model learns from.
MONTHS = 3

SIGNALS = ["often", "silence", "tenure"]


def buying_signals(sales: DataFrame, days: list[_dt.date]) -> DataFrame:
    """For each day and each customer with earlier sales: how many, how long ago, and whether one follows within 31 days."""
    def on(day: _dt.date) -> Column:
        before = F.col("sale_date") < F.lit(day)
        soon = ~before & (F.col("sale_date") < F.lit(day + _dt.timedelta(HORIZON)))
        ago = lambda pick: F.log1p(F.date_diff(F.lit(day), pick(F.when(before, F.col("sale_date")))))
        return F.struct(F.count_if(before).alias("sales"), F.log1p(F.count_if(before)).alias("often"), ago(F.max).alias("silence"),
                        ago(F.min).alias("tenure"), F.max(soon.cast("double")).alias("returned"))

    each = sales.groupBy("user_id").agg(F.array(*map(on, days)).alias("days"))
    return each.select("user_id", F.inline("days")).where("sales > 0")


def repurchase_propensity(sales: DataFrame, cutoff: _dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """The probability that each earlier customer buys within 31 days from the cutoff.

    A logistic model learns from the last three times 31 days before the cutoff who came back. Where
    these hold no example of either kind, the number of sales decides alone.
    """
    known = sales.where(F.col("sale_date") < F.lit(cutoff))
    customers = buying_signals(known, [cutoff])
    examples = buying_signals(known, [cutoff - _dt.timedelta(HORIZON * month) for month in range(1, MONTHS + 1)])
    seen = examples.agg(F.min("returned").alias("low"), F.max("returned").alias("high")).first()
    if seen["low"] == seen["high"]:
        return customers.select("user_id", (F.col("sales") / (F.col("sales") + 1)).alias("probability"))
    signals = VectorAssembler(inputCols=SIGNALS, outputCol="features")
    model = LogisticRegression(labelCol="returned", regParam=0.001).fit(signals.transform(examples))
    # Only the coefficients go to the tasks: a fitted model holds on to its session, which cannot be sent once it has observed a query.
    odds = sum((F.col(c) * float(w) for c, w in zip(SIGNALS, model.coefficients)), F.lit(float(model.intercept)))
    return customers.select("user_id", (1 / (1 + F.exp(-odds))).alias("probability"))


def recommend_products(sales: DataFrame, cutoff: _dt.date = DEFAULT_CUTOFF, top: int = 10, guides: int = 5,
                       related: int = 40) -> DataFrame:
    """The `top` products each earlier customer is most likely to buy next, all products if fewer exist.

    The customer's `guides` best-known products stand for their taste: a product scores by how many buyers
    of these also bought it, and the `related` best of each guide are looked at. The best sellers fill up. A
    customer brings rows in proportion to their products, never pairs of all of them.
    """
    spark = sales.sparkSession
    bought = sales.where(F.col("sale_date") < F.lit(cutoff)).groupBy("user_id", "product_id").agg(F.count("*").alias("n"))
    bought = stage(bought, spark, "bought")
    # Numbers in the order of the ids break ties as the ids do, and less has to be moved.
    products = bought.groupBy("product_id").agg(F.count("*").alias("buyers"), F.sum("n").alias("sales")).orderBy("product_id")
    products = stage(products.withColumn("product", F.monotonically_increasing_id()), spark, "products")
    known = bought.join(products, "product_id").select("user_id", "product", "buyers")
    best = lambda rows, key, number, *order: rows.withColumn(
        "place", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("place") <= number)

    guide = best(known, "user_id", guides, F.desc("buyers"), "product").select("user_id", "place", F.col("product").alias("guide"))
    guide = stage(guide, spark, "guides")
    # That a customer has bought a guide says nothing about buying it again, so no product leads to itself.
    together = guide.join(known, "user_id").where("guide <> product").groupBy("guide", "product").agg(F.count("*").cast("double").alias("score"))
    leads = best(together, "guide", related, F.desc("score"), "product").groupBy("guide").agg(
        F.collect_list(F.struct("product", "score")).alias("leads"))
    sellers = [r["product"] for r in products.orderBy(F.desc("sales"), "product").limit(top).collect()]
    # Under 1, so a best seller never outranks a product that a guide leads to.
    filled = F.array(*[F.struct(F.lit(p).alias("product"), F.lit(1 / (place + 2)).alias("score")) for place, p in enumerate(sellers)]).cast(
        "array<struct<product:bigint,score:double>>")
    # The leads are moved to the customers as lists: customers with the same guide follow each other, so the lists compress well.
    # Each list becomes many rows in its task, so the customers are dealt out in more and smaller parts than usual.
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    led = guide.join(leads, "guide", "left").select("user_id", "place", "leads").repartition(parts, "user_id")
    offers = F.concat(F.coalesce("leads", F.slice(filled, 1, 0)), F.when(F.col("place") == 1, filled).otherwise(F.slice(filled, 1, 0)))
    scored = led.select("user_id", F.inline(offers)).groupBy("user_id", "product").agg(F.sum("score").alias("score"))
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "product")))
    return ranked.where(F.col("rank") <= top).join(products, "product").select("user_id", "rank", "product_id")


def run_repurchase_propensity(spark: SparkSession, tables_dir: str, cutoff: _dt.date = DEFAULT_CUTOFF) -> DataFrame:
    return repurchase_propensity(transform_sales(read_table(spark, tables_dir, "purchases")), cutoff)


def run_product_recommendations(spark: SparkSession, tables_dir: str, cutoff: _dt.date = DEFAULT_CUTOFF) -> DataFrame:
    return recommend_products(transform_sales(read_table(spark, tables_dir, "purchases")), cutoff)
