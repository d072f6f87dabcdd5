"""Dashboard figures over the cleaned raw tables.

Cleaned means exact repeats removed, sparse columns dropped and rows with a null
dropped; there is no key dedup and no filter, so a sale extracted twice counts twice.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.aggregate import histogram, ranked, value_counts
from ledgerline.operators.clean import clean_data
from ledgerline.plans.etl import _warehouse
from ledgerline.plans.marts import col_or_null
from ledgerline.runtime import written_once
from ledgerline.sinks.warehouse import Warehouse
from ledgerline.plans.reference_sql import CLEAN_PRODUCTS, CLEAN_PURCHASES, CLEAN_USERS
from ledgerline.sources.tables import read_table

# Dashboard age bands, right-closed: (0,25], (25,35], (35,45], (45,100].
AGE_BANDS = [(0, 25, "18-24"), (25, 35, "25-34"), (35, 45, "35-44"), (45, 100, "45+")]


def cleaned(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return clean_data(read_table(spark, tables_dir, name))


def dashboard_kpis(users: DataFrame, products: DataFrame, sales: DataFrame) -> DataFrame:
    """One row of headline figures, from a single aggregation over the three inputs."""
    dec = "decimal(10,2)"
    parts = (
        users.select(F.lit("u").alias("t"), col_or_null(users, "location").alias("v"),
                     F.lit(None).cast(dec).alias("amt"))
        .unionByName(products.select(F.lit("p").alias("t"), col_or_null(products, "category").alias("v"),
                                     F.lit(None).cast(dec).alias("amt")))
        .unionByName(sales.select(F.lit("s").alias("t"), F.lit(None).cast("string").alias("v"),
                                  col_or_null(sales, "total_amount", dec).alias("amt")))
    )
    t = F.col("t")
    agg = parts.agg(
        F.count_if(t == "u").alias("total_users"),
        F.count_if(t == "p").alias("total_products"),
        F.count_if(t == "s").alias("n_sales"),
        F.coalesce(F.sum("amt"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.count_distinct(F.when(t == "u", F.col("v"))).alias("unique_locations"),
        F.count_distinct(F.when(t == "p", F.col("v"))).alias("product_categories"),
    )
    return agg.select(
        F.col("total_users").cast("bigint"),
        F.col("total_products").cast("bigint"),
        F.col("revenue").alias("total_sales"),
        F.try_divide(F.col("revenue"), F.col("n_sales")).cast("double").alias("avg_order_value"),
        F.col("revenue").alias("total_revenue"),
        F.col("unique_locations").cast("bigint"),
        F.col("product_categories").cast("bigint"),
    )


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per sale date, ascending; days without rows are absent."""
    return (sales.groupBy(F.col("sale_date").alias("date"))
            .agg(F.sum("total_amount").cast("decimal(20,2)").alias("sales"))
            .orderBy("date"))


def top_products(sales: DataFrame, k: int = 5) -> DataFrame:
    """The k products with the highest revenue, ranked 1..k, ties by product_id."""
    rev = (sales.groupBy("product_id")
           .agg(F.sum("total_amount").cast("decimal(20,2)").alias("sales")))
    order = [F.desc("sales"), F.asc("product_id")]
    top = rev.orderBy(*order).limit(k)
    return ranked(top, order).select("rank", "product_id", "sales").orderBy("rank")


def recent_sales(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k latest sales: sort by date descending, sale_id, extraction time, then cut."""
    order = [F.desc("sale_date"), F.asc("sale_id")]
    if "extraction_timestamp" in sales.columns:
        order.append(F.asc("extraction_timestamp"))
    return sales.orderBy(*order).limit(k).select(
        "sale_id",
        col_or_null(sales, "user_id").alias("user_id"),
        col_or_null(sales, "product_id").alias("product_id"),
        col_or_null(sales, "total_amount", "decimal(10,2)").alias("amount"),
        F.col("sale_date").alias("date"),
        col_or_null(sales, "store_location").alias("location"),
        col_or_null(sales, "payment_method").alias("payment_method"),
    )


def age_bands(users: DataFrame) -> DataFrame:
    """User counts per right-closed age band, all four bands present."""
    spark = users.sparkSession
    age = col_or_null(users, "age", "int")
    band = None
    for lo, hi, label in AGE_BANDS:
        cond = (age > lo) & (age <= hi)
        band = F.when(cond, label) if band is None else band.when(cond, label)
    counted = users.select(band.alias("age_band")).where("age_band IS NOT NULL").groupBy("age_band").count()
    labels = spark.createDataFrame([(label, i) for i, (_, _, label) in enumerate(AGE_BANDS)],
                                   "age_band string, ord int")
    return (labels.join(F.broadcast(counted), "age_band", "left")
            .select("age_band", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("users"), "ord")
            .orderBy("ord").drop("ord"))


def category_share(products: DataFrame) -> DataFrame:
    """Products per category and their percentage of all cleaned products, one decimal, half up."""
    counts = products.groupBy(col_or_null(products, "category").alias("category")).agg(
        F.count(F.lit(1)).alias("products"))
    # one-row total, broadcast back onto the per-category rows
    total = counts.agg(F.sum("products").alias("total")).withColumn("__one", F.lit(1))
    pct = F.round(F.col("products").cast("decimal(20,0)") * 100 / F.col("total").cast("decimal(20,0)"), 1)
    return (counts.withColumn("__one", F.lit(1)).join(F.broadcast(total), "__one")
            .select("category", "products", pct.cast("double").alias("pct"))
            .orderBy(F.desc("products"), F.asc("category")))


def store_revenue(sales: DataFrame) -> DataFrame:
    return (sales.groupBy("store_location")
            .agg(F.sum("total_amount").cast("decimal(20,2)").alias("total"))
            .orderBy(F.desc("total"), F.asc("store_location")))


def store_avg_order(sales: DataFrame) -> DataFrame:
    mean = F.try_divide(F.sum("total_amount"), F.count("total_amount")).cast("double")
    return (sales.groupBy("store_location").agg(mean.alias("mean_amount"))
            .orderBy(F.desc("mean_amount"), F.asc("store_location")))


def dashboard_refresh(spark: SparkSession, warehouse: Warehouse, shop_users: DataFrame,
                      shop_products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Clean the three tables once, then write every figure to `analytics.dashboard_*`.

    All twelve figures read the cleaned rows from the shared scratch area, where they are removed
    at the end. Returns one row per figure.
    """
    with ThreadPoolExecutor(max_workers=3) as pool:
        cleaned_tables = list(pool.map(clean_data, (shop_users, shop_products, purchases)))
    with written_once(spark, *cleaned_tables) as (users, products, sales):
        figures = {
            "kpis": dashboard_kpis(users, products, sales),
            "daily_revenue": daily_revenue(sales),
            "top_products": top_products(sales),
            "recent_sales": recent_sales(sales),
            "age_bands": age_bands(users),
            "age_histogram": histogram(users, "age", 8),
            "price_histogram": histogram(products, "price", 10),
            "payment_method_counts": value_counts(sales, "payment_method"),
            "user_location_counts": value_counts(users, "location"),
            "category_share": category_share(products),
            "store_revenue": store_revenue(sales),
            "store_avg_order": store_avg_order(sales),
        }
        rows = []
        for name, frame in figures.items():
            table = f"analytics.dashboard_{name}"
            warehouse.replace(frame, table)
            rows.append((name, table, warehouse.row_count(table)))
    return spark.createDataFrame(rows, "figure string, table_name string, rows bigint")


# ---- runners -------------------------------------------------------------------

def cleaned_all(spark: SparkSession, tables_dir: str, names=("shop_users", "shop_products", "purchases")):
    """Clean several raw tables at once; each cleaning is its own Spark job."""
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        return [f.result() for f in [pool.submit(cleaned, spark, tables_dir, n) for n in names]]


def run_dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard_kpis(*cleaned_all(spark, tables_dir))


def run_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_revenue(cleaned(spark, tables_dir, "purchases"))


def run_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products(cleaned(spark, tables_dir, "purchases"))


def run_recent_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recent_sales(cleaned(spark, tables_dir, "purchases"))


def run_age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return age_bands(cleaned(spark, tables_dir, "shop_users"))


def run_age_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histogram(cleaned(spark, tables_dir, "shop_users"), "age", 8)


def run_price_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histogram(cleaned(spark, tables_dir, "shop_products"), "price", 10)


def run_payment_method_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_counts(cleaned(spark, tables_dir, "purchases"), "payment_method")


def run_user_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_counts(cleaned(spark, tables_dir, "shop_users"), "location")


def run_category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_share(cleaned(spark, tables_dir, "shop_products"))


def run_store_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_revenue(cleaned(spark, tables_dir, "purchases"))


def run_store_avg_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_avg_order(cleaned(spark, tables_dir, "purchases"))


def run_dashboard_refresh(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    return dashboard_refresh(spark, _warehouse(spark, warehouse_root), read_table(spark, tables_dir, "shop_users"),
                             read_table(spark, tables_dir, "shop_products"), read_table(spark, tables_dir, "purchases"))


# ---- reference SQL -------------------------------------------------------------

DAILY_REVENUE_SQL = "WITH" + CLEAN_PURCHASES + """
SELECT sale_date AS date, CAST(sum(total_amount) AS DECIMAL(20,2)) AS sales
FROM clean_purchases GROUP BY sale_date ORDER BY date"""

TOP_PRODUCTS_SQL = "WITH" + CLEAN_PURCHASES + """
SELECT CAST(row_number() OVER (ORDER BY sales DESC, product_id) AS INT) AS rank, product_id, sales
FROM (SELECT product_id, CAST(sum(total_amount) AS DECIMAL(20,2)) AS sales
      FROM clean_purchases GROUP BY product_id)
ORDER BY sales DESC, product_id LIMIT 5"""

STORE_REVENUE_SQL = "WITH" + CLEAN_PURCHASES + """
SELECT store_location, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total
FROM clean_purchases GROUP BY store_location ORDER BY total DESC, store_location"""

STORE_AVG_ORDER_SQL = "WITH" + CLEAN_PURCHASES + """
SELECT store_location, CAST(sum(total_amount) AS DOUBLE) / count(*) AS mean_amount
FROM clean_purchases GROUP BY store_location ORDER BY mean_amount DESC, store_location"""

PAYMENT_METHOD_COUNTS_SQL = "WITH" + CLEAN_PURCHASES + """
SELECT payment_method AS value, count(*) AS count
FROM clean_purchases GROUP BY payment_method ORDER BY count DESC, value"""

USER_LOCATION_COUNTS_SQL = "WITH" + CLEAN_USERS + """
SELECT location AS value, count(*) AS count
FROM clean_users GROUP BY location ORDER BY count DESC, value"""

AGE_BANDS_SQL = "WITH" + CLEAN_USERS + """,
bands AS (SELECT * FROM (VALUES ('18-24', 0, 25, 0), ('25-34', 25, 35, 1), ('35-44', 35, 45, 2),
                                ('45+', 45, 100, 3)) AS b(age_band, lo, hi, ord))
SELECT b.age_band, count(u.age) AS users
FROM bands b LEFT JOIN clean_users u ON u.age > b.lo AND u.age <= b.hi
GROUP BY b.age_band, b.ord ORDER BY b.ord"""

DASHBOARD_KPIS_SQL = "WITH" + CLEAN_PURCHASES + "," + CLEAN_USERS + "," + CLEAN_PRODUCTS + """
SELECT (SELECT count(*) FROM clean_users) AS total_users,
       (SELECT count(*) FROM clean_products) AS total_products,
       CAST((SELECT sum(total_amount) FROM clean_purchases) AS DECIMAL(20,2)) AS total_sales,
       (SELECT CAST(sum(total_amount) AS DOUBLE) / count(*) FROM clean_purchases) AS avg_order_value,
       CAST((SELECT sum(total_amount) FROM clean_purchases) AS DECIMAL(20,2)) AS total_revenue,
       (SELECT count(DISTINCT location) FROM clean_users) AS unique_locations,
       (SELECT count(DISTINCT category) FROM clean_products) AS product_categories"""
