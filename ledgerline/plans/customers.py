"""Customers across accounts and channels: merged accounts, and one purchase history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.operators.components import connected_components
from ledgerline.plans.api import _responses, order_records
from ledgerline.plans.etl import _warehouse, transform_sales
from ledgerline.plans.reports import email_key
from ledgerline.sources.tables import read_table


def unified_customers(shop_users: DataFrame, sales: DataFrame) -> DataFrame:
    """Accounts that share an email, directly or through other accounts, as one customer with its revenue.

    One row per account. Accounts of an email are linked to the smallest of them, so an email with
    many accounts gives one link each. Accounts without an email stand alone.
    """
    emails = shop_users.select("user_id", email_key(F.col("email")).alias("email_key")).where("email_key <> ''").distinct()
    first = emails.groupBy("email_key").agg(F.min("user_id").alias("first_id"))
    groups = connected_components(emails.join(first, "email_key").select("user_id", "first_id"))
    accounts = (shop_users.select("user_id").distinct().join(groups, F.col("user_id") == F.col("node"), "left")
                .select("user_id", F.coalesce("component", "user_id").alias("customer_id")))
    spent = sales.groupBy("user_id").agg(F.sum("total_amount").alias("spent"))
    totals = accounts.join(spent, "user_id", "left").groupBy("customer_id").agg(
        F.count("*").alias("accounts"), F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))
    return accounts.join(totals, "customer_id").select("user_id", "customer_id", "accounts", "revenue")


def valid_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(orders, rejects): the last record of each order; records without id, customer or date are rejects."""
    dated = orders.withColumn("purchase_date", F.expr("try_cast(regexp_extract(placed_at, '^\\\\s*(\\\\d{4}-\\\\d{2}-\\\\d{2})(?!\\\\d)', 1) as date)"))
    usable = F.col("order_id").isNotNull() & F.col("customer.id").isNotNull() & F.col("purchase_date").isNotNull()
    last = dated.where(usable).groupBy("order_id").agg(
        F.max_by(F.struct("customer", "amount", "currency", "purchase_date"), F.struct("response_id", "position")).alias("o"))
    return last.select("order_id", "o.*"), dated.where(~usable).drop("purchase_date")


def customer_timeline(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Shop sales and API orders in one history per customer, numbered by date, channel and id.

    Numbers are made of a place within the day and the count of earlier days, so a customer with very
    many purchases is spread over tasks by day.
    """
    shop = sales.select(F.lit("shop").alias("channel"), F.col("sale_id").alias("transaction_id"), "user_id",
                        F.col("sale_date").alias("purchase_date"), F.col("total_amount").cast("decimal(10,2)").alias("amount"),
                        F.lit(None).cast("string").alias("currency"))
    api = orders.select(F.lit("api").alias("channel"), F.col("order_id").alias("transaction_id"),
                        F.col("customer.id").cast("string").alias("user_id"), "purchase_date",
                        F.col("amount").try_cast("decimal(10,2)").alias("amount"), "currency")
    both, day = shop.unionByName(api), ["user_id", "purchase_date", "channel"]
    days = both.groupBy(*day).agg(F.count("*").alias("n"))
    before = days.select(*day, (F.sum("n").over(Window.partitionBy("user_id").orderBy("purchase_date", "channel")) - F.col("n")).alias("before"))
    placed = both.withColumn("place", F.row_number().over(Window.partitionBy(*day).orderBy("transaction_id")))
    return placed.join(before, day).select("channel", "transaction_id", "user_id", "purchase_date", "amount", "currency",
                                           (F.col("before") + F.col("place")).alias("purchase_number"))


def run_unified_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unified_customers(read_table(spark, tables_dir, "shop_users"), transform_sales(read_table(spark, tables_dir, "purchases")))


def run_customer_timeline(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Purchase histories; API orders without id, customer or date go to a table of their own."""
    records, _ = order_records(_responses(spark, tables_dir))
    orders, rejects = valid_orders(records)
    _warehouse(spark, warehouse_root).append(rejects, "raw_data.order_rejects")
    return customer_timeline(transform_sales(read_table(spark, tables_dir, "purchases")), orders)
