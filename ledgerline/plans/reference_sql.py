"""Reference SQL stating what the cleaned inputs of the marts and figures hold.

Written for DuckDB over the raw tables registered as views under their own names,
for use as independent checks of the DataFrame jobs. The cleaned forms assume no
column is sparse enough to be dropped, which holds for the shop tables.
"""

CLEAN_PURCHASES = """
clean_purchases AS (
  SELECT DISTINCT * FROM purchases
  WHERE sale_id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
    AND quantity IS NOT NULL AND unit_price IS NOT NULL AND total_amount IS NOT NULL
    AND sale_date IS NOT NULL AND store_location IS NOT NULL AND payment_method IS NOT NULL
    AND source_file IS NOT NULL AND extraction_timestamp IS NOT NULL)"""

CLEAN_USERS = """
clean_users AS (
  SELECT DISTINCT * FROM shop_users
  WHERE user_id IS NOT NULL AND name IS NOT NULL AND email IS NOT NULL AND age IS NOT NULL
    AND gender IS NOT NULL AND location IS NOT NULL AND registration_date IS NOT NULL
    AND last_active IS NOT NULL AND source_file IS NOT NULL AND extraction_timestamp IS NOT NULL)"""

CLEAN_PRODUCTS = """
clean_products AS (
  SELECT DISTINCT * FROM shop_products
  WHERE product_id IS NOT NULL AND name IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL
    AND description IS NOT NULL AND brand IS NOT NULL AND created_date IS NOT NULL
    AND updated_date IS NOT NULL)"""

LOADED_SALES = CLEAN_PURCHASES + """,
sales AS (
  SELECT sale_id, user_id, product_id, quantity, unit_price, total_amount, sale_date, store_location,
         payment_method, source_file, extraction_timestamp
  FROM (SELECT *, row_number() OVER (PARTITION BY sale_id
          ORDER BY extraction_timestamp DESC, total_amount DESC, source_file DESC) AS rn
        FROM clean_purchases WHERE total_amount >= 0) WHERE rn = 1)"""

LOADED_USERS = CLEAN_USERS + """,
users AS (
  SELECT user_id, name, email, age, gender, location, registration_date, last_active, source_file,
         extraction_timestamp
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id
          ORDER BY extraction_timestamp DESC, last_active DESC, email ASC) AS rn
        FROM clean_users WHERE age BETWEEN 18 AND 100) WHERE rn = 1)"""

LOADED_PRODUCTS = CLEAN_PRODUCTS + """,
products AS (SELECT * FROM clean_products)"""


def half_up_average(total: str, count: str) -> str:
    """Integer-cents average rounded half up, exact for non-negative totals."""
    return (f"CAST(((2 * CAST({total} * 100 AS BIGINT) + {count}) // (2 * {count})) * 0.01 AS DECIMAL(10,2))")
