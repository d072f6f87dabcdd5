"""The three sales marts: per user, per product and per day, and their refresh.

Totals are aggregated before they meet a dimension table, so those joins see one row
per key; a hot user or product is combined on the map side by partial aggregation
instead of landing whole in one join task. Only categories are joined to single sales.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import (
    age_group, as_date, customer_lifetime_days, is_active, money_average, money_total, run_timestamp,
)
from ledgerline.operators.aggregate import top_value_per_group
from ledgerline.plans.etl import _warehouse, transform_products, transform_sales, transform_users
from ledgerline.runtime import written_once
from ledgerline.sinks.warehouse import Warehouse
from ledgerline.plans.reference_sql import LOADED_PRODUCTS, LOADED_SALES, LOADED_USERS, half_up_average
from ledgerline.sources.tables import read_table

DEFAULT_AS_OF = _dt.date(2025, 1, 1)

USER_MART = "processed_data.user_analytics"
PRODUCT_MART = "processed_data.product_analytics"
DAILY_MART = "processed_data.sales_analytics"

#: What the marts read of the sales.
SALES_COLUMNS = ["user_id", "product_id", "total_amount", "sale_date", "store_location"]


def col_or_null(df: DataFrame, name: str, dtype: str = "string"):
    """A column of the frame, or a typed null when cleaning dropped it."""
    if name in df.columns:
        return F.col(name)
    return F.lit(None).cast(dtype)


def mart_sales(sales: DataFrame) -> DataFrame:
    """The columns that the marts read, so that sales written for them hold no others."""
    return sales.select(*[c for c in SALES_COLUMNS if c in sales.columns])


def _category_sales(sales: DataFrame, products: DataFrame, key: str) -> DataFrame:
    """(key, category, n): sales rows per key and category, for sales of known products."""
    cats = products.select("product_id", col_or_null(products, "category").alias("category"))
    return (sales.select(key, "product_id").join(cats, "product_id")
            .groupBy(key, "category").agg(F.count(F.lit(1)).alias("n")))


def user_analytics(users: DataFrame, products: DataFrame, sales: DataFrame,
                   as_of=DEFAULT_AS_OF, run_ts: _dt.datetime | None = None) -> DataFrame:
    """One row per user: purchases, spend, average, favourite category, lifetime, activity.

    Users without sales keep a row with zero counts and null dates; sales of
    unknown users are left out by the join from users.
    """
    per_user = sales.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_purchases"),
        money_total(F.col("total_amount")).alias("total_spent"),
        F.max("sale_date").alias("last_purchase_date"),
        F.min("sale_date").alias("first_purchase_date"),
    )
    favourite = top_value_per_group(_category_sales(sales, products, "user_id"),
                                    "user_id", "category", "n").withColumnRenamed("category", "favorite_category")
    purchases = F.coalesce(F.col("total_purchases"), F.lit(0)).cast("bigint")
    spent = F.coalesce(F.col("total_spent"), F.lit(0)).cast("decimal(20,2)")
    reg = col_or_null(users, "registration_date", "date")
    last = col_or_null(users, "last_active", "date")
    return (
        users.join(per_user, "user_id", "left")
        .join(favourite, "user_id", "left")
        .select(
            F.col("user_id"),
            col_or_null(users, "name").alias("name"),
            age_group(col_or_null(users, "age", "int")).alias("age_group"),
            col_or_null(users, "location").alias("location"),
            purchases.alias("total_purchases"),
            spent.alias("total_spent"),
            money_average(spent, purchases).alias("avg_purchase_value"),
            F.col("favorite_category"),
            customer_lifetime_days(reg, last, as_of).alias("customer_lifetime_days"),
            F.col("last_purchase_date"),
            F.col("first_purchase_date"),
            is_active(last, as_of).alias("is_active"),
            run_timestamp(run_ts).alias("processing_date"),
        )
    )


def product_analytics(products: DataFrame, sales: DataFrame,
                      run_ts: _dt.datetime | None = None) -> DataFrame:
    """One row per product: sale rows, revenue, list price, distinct customers, store locations.

    Customers are counted apart, so that the many pairs of product and customer carry nothing else.
    """
    per_product = sales.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_sales"),
        money_total(F.col("total_amount")).alias("total_revenue"),
        F.sort_array(F.collect_set(col_or_null(sales, "store_location"))).alias("top_locations"),
    )
    customers = (sales.select("product_id", "user_id").distinct()
                 .groupBy("product_id").agg(F.count("user_id").alias("unique_customers")))
    return (
        products.join(per_product, "product_id", "left").join(customers, "product_id", "left")
        .select(
            F.col("product_id"),
            col_or_null(products, "name").alias("name"),
            col_or_null(products, "category").alias("category"),
            col_or_null(products, "brand").alias("brand"),
            F.coalesce(F.col("total_sales"), F.lit(0)).cast("bigint").alias("total_sales"),
            F.coalesce(F.col("total_revenue"), F.lit(0)).cast("decimal(20,2)").alias("total_revenue"),
            col_or_null(products, "price", "decimal(10,2)").cast("decimal(10,2)").alias("avg_price"),
            F.coalesce(F.col("unique_customers"), F.lit(0)).cast("bigint").alias("unique_customers"),
            F.coalesce(F.col("top_locations"), F.array().cast("array<string>")).alias("top_locations"),
            run_timestamp(run_ts).alias("processing_date"),
        )
    )


def daily_sales_analytics(products: DataFrame, sales: DataFrame,
                          run_ts: _dt.datetime | None = None) -> DataFrame:
    """One row per sale date: rows, revenue, average order, distinct customers and
    products, the top category (known products only) and the top store location."""
    daily = sales.groupBy(F.col("sale_date").alias("date")).agg(
        F.count(F.lit(1)).alias("total_sales"),
        money_total(F.col("total_amount")).alias("total_revenue"),
        F.count_distinct("user_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products"),
    )
    dated = sales.withColumn("date", F.col("sale_date"))
    top_cat = top_value_per_group(_category_sales(dated, products, "date"), "date", "category", "n")
    loc_counts = (dated.groupBy("date", col_or_null(sales, "store_location").alias("store_location"))
                  .agg(F.count(F.lit(1)).alias("n")))
    top_loc = top_value_per_group(loc_counts, "date", "store_location", "n")
    return (
        daily.join(top_cat, "date", "left").join(top_loc, "date", "left")
        .select(
            "date", "total_sales", "total_revenue",
            money_average(F.col("total_revenue"), F.col("total_sales")).alias("avg_order_value"),
            "unique_customers", "unique_products",
            F.col("category").alias("top_category"),
            F.col("store_location").alias("top_location"),
            run_timestamp(run_ts).alias("processing_date"),
        )
    )


LOADS = {"users": (transform_users, "shop_users"), "products": (transform_products, "shop_products"),
         "sales": (transform_sales, "purchases")}


def cleaned_inputs(spark: SparkSession, tables_dir: str, which=("users", "products", "sales")):
    """users, products and sales (or the ones named) as their load jobs would leave them.

    The cleanings are independent Spark jobs, so they are submitted together and
    share the cluster instead of queueing behind each other.
    """
    with ThreadPoolExecutor(max_workers=len(which)) as pool:
        futures = [pool.submit(LOADS[w][0], read_table(spark, tables_dir, LOADS[w][1])) for w in which]
        return tuple(f.result() for f in futures)


def mart_refresh(spark: SparkSession, warehouse: Warehouse, users: DataFrame, products: DataFrame,
                 sales: DataFrame, as_of=DEFAULT_AS_OF, run_ts: _dt.datetime | None = None) -> DataFrame:
    """Upsert the three marts by key, side by side; keys gone from the source stay as they were."""
    run_ts = run_ts or _dt.datetime.now().replace(tzinfo=None)
    marts = [
        ("user_analytics", USER_MART, user_analytics(users, products, sales, as_of, run_ts), ["user_id"]),
        ("product_analytics", PRODUCT_MART, product_analytics(products, sales, run_ts), ["product_id"]),
        ("sales_analytics", DAILY_MART, daily_sales_analytics(products, sales, run_ts), ["date"]),
    ]

    def refresh(name, table, frame, keys):
        return name, warehouse.upsert(frame, table, keys), warehouse.row_count(table)

    with ThreadPoolExecutor(max_workers=len(marts)) as pool:
        rows = list(pool.map(lambda mart: refresh(*mart), marts))
    return spark.createDataFrame(rows, "mart string, rows_upserted bigint, rows_after bigint")


# ---- runners -------------------------------------------------------------------

def run_user_analytics(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    users, products, sales = cleaned_inputs(spark, tables_dir)
    return user_analytics(users, products, sales, as_date(as_of) if not isinstance(as_of, _dt.date) else as_of)


def run_product_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    products, sales = cleaned_inputs(spark, tables_dir, ("products", "sales"))
    return product_analytics(products, sales)


def run_daily_sales_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    products, sales = cleaned_inputs(spark, tables_dir, ("products", "sales"))
    return daily_sales_analytics(products, sales)


def run_mart_refresh(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    users, products, sales = cleaned_inputs(spark, tables_dir)
    with written_once(spark, users, products, mart_sales(sales)) as (users, products, sales):
        return mart_refresh(spark, _warehouse(spark, warehouse_root), users, products, sales)


# ---- reference SQL -------------------------------------------------------------

_FAVOURITE = """
ranked AS (
  SELECT s.user_id, p.category, count(*) AS n,
         row_number() OVER (PARTITION BY s.user_id ORDER BY count(*) DESC, p.category) AS rk
  FROM sales s JOIN products p ON s.product_id = p.product_id GROUP BY s.user_id, p.category)"""

USER_ANALYTICS_SQL = "WITH" + LOADED_SALES + "," + LOADED_USERS + "," + LOADED_PRODUCTS + "," + _FAVOURITE + """,
per_user AS (
  SELECT user_id, count(*) AS n, sum(total_amount) AS spent, max(sale_date) AS last_d, min(sale_date) AS first_d
  FROM sales GROUP BY user_id)
SELECT u.user_id, u.name,
       CASE WHEN u.age < 25 THEN '18-24' WHEN u.age < 35 THEN '25-34' WHEN u.age < 45 THEN '35-44'
            WHEN u.age < 55 THEN '45-54' ELSE '55+' END AS age_group,
       u.location, coalesce(p.n, 0) AS total_purchases,
       CAST(coalesce(p.spent, 0) AS DECIMAL(20,2)) AS total_spent,
       CASE WHEN p.n IS NULL THEN CAST(0 AS DECIMAL(10,2)) ELSE """ + half_up_average("p.spent", "p.n") + """ END
         AS avg_purchase_value,
       r.category AS favorite_category,
       CASE WHEN u.last_active IS NOT NULL THEN CAST(DATE '2025-01-01' - u.registration_date AS INT) END
         AS customer_lifetime_days,
       p.last_d AS last_purchase_date, p.first_d AS first_purchase_date,
       coalesce(u.last_active >= DATE '2025-01-01' - INTERVAL 30 DAY, false) AS is_active
FROM users u LEFT JOIN per_user p ON u.user_id = p.user_id
LEFT JOIN ranked r ON u.user_id = r.user_id AND r.rk = 1"""

PRODUCT_ANALYTICS_SQL = "WITH" + LOADED_SALES + "," + LOADED_PRODUCTS + """,
per_product AS (
  SELECT product_id, count(*) AS n, sum(total_amount) AS revenue, count(DISTINCT user_id) AS customers,
         list_sort(list_distinct(list(store_location))) AS locations
  FROM sales GROUP BY product_id)
SELECT p.product_id, p.name, p.category, p.brand, coalesce(s.n, 0) AS total_sales,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(20,2)) AS total_revenue, p.price AS avg_price,
       coalesce(s.customers, 0) AS unique_customers,
       coalesce(s.locations, []) AS top_locations
FROM products p LEFT JOIN per_product s ON p.product_id = s.product_id"""

DAILY_SALES_ANALYTICS_SQL = "WITH" + LOADED_SALES + "," + LOADED_PRODUCTS + """,
cat AS (
  SELECT s.sale_date, p.category,
         row_number() OVER (PARTITION BY s.sale_date ORDER BY count(*) DESC, p.category) AS rk
  FROM sales s JOIN products p ON s.product_id = p.product_id GROUP BY s.sale_date, p.category),
loc AS (
  SELECT sale_date, store_location,
         row_number() OVER (PARTITION BY sale_date ORDER BY count(*) DESC, store_location) AS rk
  FROM sales GROUP BY sale_date, store_location),
daily AS (
  SELECT sale_date, count(*) AS n, sum(total_amount) AS revenue, count(DISTINCT user_id) AS customers,
         count(DISTINCT product_id) AS products
  FROM sales GROUP BY sale_date)
SELECT d.sale_date AS date, d.n AS total_sales, CAST(d.revenue AS DECIMAL(20,2)) AS total_revenue,
       """ + half_up_average("d.revenue", "d.n") + """ AS avg_order_value,
       d.customers AS unique_customers, d.products AS unique_products,
       c.category AS top_category, l.store_location AS top_location
FROM daily d LEFT JOIN cat c ON d.sale_date = c.sale_date AND c.rk = 1
LEFT JOIN loc l ON d.sale_date = l.sale_date AND l.rk = 1"""
