"""Referential audit jobs over the raw feed tables, each with a SQL statement of its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.operators import integrity as I
from cairn.sources.tables import read_raw
from cairn.tables import CATEGORY_TRANSLATION, CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS


def untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw product categories with no exactly equal key in the translation table."""
    return I.missing_lookup_values(
        read_raw(spark, data_dir, PRODUCTS), read_raw(spark, data_dir, CATEGORY_TRANSLATION), "product_category_name"
    )


def orders_without_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orders whose present account key matches no raw account."""
    return I.orphan_count(read_raw(spark, data_dir, ORDERS), read_raw(spark, data_dir, CUSTOMERS), "customer_id")


def items_without_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw items whose present order key matches no raw order."""
    return I.orphan_count(read_raw(spark, data_dir, ORDER_ITEMS), read_raw(spark, data_dir, ORDERS), "order_id")


def items_without_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw items matching no raw product, items without a product key included."""
    return I.unmatched_count(read_raw(spark, data_dir, ORDER_ITEMS), read_raw(spark, data_dir, PRODUCTS), "product_id")


def orders_without_items_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw status, orders with a key that no item references; they cannot enter the fact."""
    return I.childless_by_group(
        read_raw(spark, data_dir, ORDERS), read_raw(spark, data_dir, ORDER_ITEMS), "order_id", "order_status", "orders"
    )


UNTRANSLATED_CATEGORIES_SQL = (
    "SELECT DISTINCT p.product_category_name FROM raw_products p "
    "WHERE p.product_category_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_category_name_translation t "
    "WHERE t.product_category_name = p.product_category_name)"
)
ORDERS_WITHOUT_CUSTOMER_SQL = (
    "SELECT count(*) AS orphans FROM raw_orders o WHERE o.customer_id IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id)"
)
ITEMS_WITHOUT_ORDER_SQL = (
    "SELECT count(*) AS orphans FROM raw_order_items i WHERE i.order_id IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM raw_orders o WHERE o.order_id = i.order_id)"
)
ITEMS_WITHOUT_PRODUCT_SQL = (
    "SELECT count(*) AS unmatched FROM raw_order_items i LEFT JOIN "
    "(SELECT DISTINCT product_id FROM raw_products) p ON p.product_id = i.product_id WHERE p.product_id IS NULL"
)
ORDERS_WITHOUT_ITEMS_BY_STATUS_SQL = (
    "SELECT o.order_status, count(*) AS orders FROM raw_orders o WHERE o.order_id IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM raw_order_items i WHERE i.order_id = o.order_id) GROUP BY o.order_status"
)
