"""Each query over the sf0.01 tables agrees with its reference SQL run by DuckDB."""

import pytest

from ledgerline.plans import  etl
from tests.oracle import assert_same


@pytest.mark.parametrize("run, sql", [
    (etl.run_users_etl, etl.USERS_ETL_SQL),
    (etl.run_products_etl, etl.PRODUCTS_ETL_SQL),
    (etl.run_sales_etl, etl.SALES_ETL_SQL),
], ids=["users_etl", "products_etl", "sales_etl"])
def test_load_matches_sql(spark, sf001, scratch, run, sql):
    assert_same(run(spark, sf001, scratch + "/wh"), sql, sf001)
