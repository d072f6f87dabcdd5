"""Sales for readers outside the company: no user ids, and customer traits only where many share them."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import age_group
from ledgerline.plans.etl import transform_sales, transform_users
from ledgerline.sources.tables import read_table

TRAITS = ["age_group", "user_location"]


def pseudonym(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text in hex: known ids cannot be tried out without the secret."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    padded = lambda byte: F.lit(bytes(k ^ byte for k in key))
    inner = F.unhex(F.sha2(F.concat(padded(0x36), F.encode(value, "UTF-8")), 256))
    return F.sha2(F.concat(padded(0x5C), inner), 256)


def shared_traits(users: DataFrame, sales: DataFrame, k: int) -> DataFrame:
    """Age group and location of each buyer who has them in common with at least k buyers, self included."""
    buyers = users.select("user_id", age_group(F.col("age")).alias("age_group"), F.col("location").alias("user_location")).join(
        sales.select("user_id").distinct(), "user_id", "left_semi")
    common = buyers.groupBy(*TRAITS).agg(F.count("*").alias("buyers")).where(F.col("buyers") >= k)
    return buyers.join(common, TRAITS, "left_semi")


def public_sales(sales: DataFrame, users: DataFrame, secret: str, k: int = 10) -> DataFrame:
    """Each sale with a pseudonym for its customer.

    Equal ids get equal pseudonyms wherever the secret is the same. `users` has one row per id. The
    secret is part of the query plan, so plans of this job are as confidential as the secret.
    """
    return sales.join(shared_traits(users, sales, k), "user_id", "left").select(
        "sale_id", pseudonym(F.col("user_id"), secret).alias("customer"), "product_id", "total_amount", "sale_date",
        "store_location", "payment_method", *TRAITS)


def run_public_sales(spark: SparkSession, tables_dir: str, secret: str | None = None, k: int = 10) -> DataFrame:
    """Without a secret each run draws its own, and its pseudonyms match no other run's."""
    return public_sales(transform_sales(read_table(spark, tables_dir, "purchases")),
                        transform_users(read_table(spark, tables_dir, "shop_users")), secret or secrets.token_hex(32), k)
