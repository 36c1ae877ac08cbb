"""Approximate profiling jobs with bounded error, for feeds too large for exact distinct counts.

Their results are estimates, so they have no exact SQL statement; tests compare them with exact
answers within the stated bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.operators import sketches as S
from cairn.operators import warehouse as W
from cairn.plans.warehouse import fact_and_products
from cairn.sources.tables import read_raw
from cairn.tables import CUSTOMERS, ORDER_ITEMS


def approx_persons_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: exact accounts and distinct persons estimated within 2% (exact for small states)."""
    return S.approx_distinct_by_group(
        read_raw(spark, data_dir, CUSTOMERS), "customer_state", "customer_unique_id", "persons", "accounts"
    )


def approx_customers_key_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw accounts in one row: exact rows and NULLs, estimated surplus of account and person keys."""
    return S.approx_key_surplus(
        read_raw(spark, data_dir, CUSTOMERS),
        {"duplicate_customer_id": "customer_id", "customer_unique_id": "customer_unique_id"},
        {
            "null_customer_zip_code_prefix": "customer_zip_code_prefix",
            "null_customer_city": "customer_city",
            "null_customer_state": "customer_state",
        },
    )


def approx_price_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per English category: exact items and the median, 90th and 99th percentile price."""
    fact = W.with_english_category(*fact_and_products(spark, data_dir))
    return S.approx_quantiles_by_group(
        fact, "product_category_name_english", "price", {"price_p50": 0.5, "price_p90": 0.9, "price_p99": 0.99}
    )


def approx_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers holding at least one percent of the raw item rows that name a seller."""
    return S.heavy_hitters(read_raw(spark, data_dir, ORDER_ITEMS), "seller_id", 0.01)
