"""Jobs on sellers, payments, reviews and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.parsing import parse_decimal, parse_smallint
from cairn.operators import commerce as C
from cairn.operators import warehouse as W
from cairn.operators.staging import accepted_rows, flag_rows, rejected_rows
from cairn.plans.sql_text import accepted_sql, date_key_sql, parse_sql
from cairn.plans.warehouse import BUILD_FACT_SALES_SQL, ORDER_TOTALS_SQL, fact_rows, staged, staged_many, write_table
from cairn.session import new_run_dir, run_side_by_side
from cairn.sources.tables import read_raw, replace_table
from cairn.tables import CUSTOMERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS, ORDERS, SELLERS


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per payment with an order and a readable value; rows delivered twice are one payment."""
    delivered = read_raw(spark, data_dir, ORDER_PAYMENTS).distinct()
    payments = delivered.select("order_id", parse_decimal("payment_value").alias("payment_value"))
    return payments.where("order_id IS NOT NULL AND payment_value IS NOT NULL")


def build_dim_seller(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Seller dimension with the sellers that only order items mention; rejected feed rows go to quarantine."""
    root = warehouse_dir or new_run_dir(spark, "dim_seller")
    flagged, items = run_side_by_side(
        [lambda: flag_rows(read_raw(spark, data_dir, SELLERS), SELLERS), lambda: staged(spark, data_dir, ORDER_ITEMS)]
    )
    replace_table(rejected_rows(flagged, SELLERS), root, "quarantine", SELLERS.staged_name)
    return write_table(spark, C.dim_seller(accepted_rows(flagged, SELLERS), items), root, "dim_seller")


def reconcile_order_payments(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """What was paid for each order against its value; payments without an order or a readable value go to quarantine.

    Rows that are equal in all columns are one payment.
    """
    flagged = flag_rows(read_raw(spark, data_dir, ORDER_PAYMENTS), ORDER_PAYMENTS)
    replace_table(rejected_rows(flagged, ORDER_PAYMENTS), warehouse_dir or new_run_dir(spark, "payments"), "quarantine", ORDER_PAYMENTS.staged_name)
    return C.reconcile_payments(_payments(spark, data_dir), W.order_totals(*staged_many(spark, data_dir, ORDERS, ORDER_ITEMS)))


def build_fact_orders(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Sales fact at order grain, which also holds orders without items."""
    tables = staged_many(spark, data_dir, ORDERS, CUSTOMERS, ORDER_ITEMS)
    return write_table(spark, C.fact_orders(*tables, _payments(spark, data_dir)), warehouse_dir, "fact_orders")


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders waiting for the carrier and in transit on every day."""
    return C.order_backlog(staged(spark, data_dir, ORDERS))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought in the same order, with how much more often than chance each pair occurs."""
    return C.bought_together(fact_rows(spark, data_dir))


def sales_between_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item sales from each seller state to each customer state."""
    return C.sales_between(fact_rows(spark, data_dir), staged(spark, data_dir, SELLERS))


def review_score_by_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders and their mean review score per day of delay; reviews delivered twice count once."""
    delivered = read_raw(spark, data_dir, ORDER_REVIEWS).distinct()
    reviews = delivered.select("order_id", parse_smallint("review_score").alias("review_score")).where("review_score BETWEEN 1 AND 5")
    return C.scores_by_delay(staged(spark, data_dir, ORDERS), reviews)


BUILD_DIM_SELLER_SQL = (
    f"WITH s AS ({accepted_sql(SELLERS)}), i AS (SELECT seller_id, count(*) AS items FROM ({accepted_sql(ORDER_ITEMS)}) GROUP BY seller_id) "
    "SELECT coalesce(s.seller_id, i.seller_id) AS seller_id, seller_zip_code_prefix, seller_city, seller_state, "
    "s.seller_id IS NOT NULL AS in_feed, coalesce(items, 0) AS items FROM s FULL JOIN i ON s.seller_id = i.seller_id"
)
RECONCILE_ORDER_PAYMENTS_SQL = (
    f"WITH t AS ({ORDER_TOTALS_SQL}), d AS (SELECT DISTINCT * FROM raw_order_payments), "
    f"p AS (SELECT order_id, {parse_sql('payment_value', 'decimal')} AS value FROM d), "
    "s AS (SELECT order_id, count(*) AS payments, CAST(sum(value) AS DECIMAL(20,2)) AS paid_value FROM p "
    "WHERE order_id IS NOT NULL AND value IS NOT NULL GROUP BY order_id) "
    "SELECT coalesce(t.order_id, s.order_id) AS order_id, order_value, coalesce(payments, 0) AS payments, paid_value, "
    "CAST(coalesce(paid_value, 0) - coalesce(order_value, 0) AS DECIMAL(22,2)) AS difference FROM t FULL JOIN s ON t.order_id = s.order_id"
)
PRODUCTS_BOUGHT_TOGETHER_SQL = (
    f"WITH fact AS ({BUILD_FACT_SALES_SQL}), b AS (SELECT DISTINCT order_id, product_id FROM fact), "
    "n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id), "
    "t AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together "
    "FROM b a JOIN b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL) "
    "SELECT product_a, product_b, orders_together, x.orders AS orders_a, y.orders AS orders_b, "
    "CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM fact) / (CAST(x.orders AS DOUBLE) * y.orders) AS lift "
    "FROM t JOIN n x ON x.product_id = product_a JOIN n y ON y.product_id = product_b"
)
SALES_BETWEEN_REGIONS_SQL = (
    f"WITH fact AS ({BUILD_FACT_SALES_SQL}), s AS ({accepted_sql(SELLERS)}) "
    "SELECT s.seller_state, customer_state, count(*) AS items, count(DISTINCT order_id) AS orders, "
    "CAST(sum(price) AS DECIMAL(20,2)) AS total_price, CAST(sum(freight_value) AS DECIMAL(20,2)) AS total_freight "
    "FROM fact LEFT JOIN s ON fact.seller_id = s.seller_id GROUP BY s.seller_state, customer_state"
)
REVIEW_SCORE_BY_DELIVERY_DELAY_SQL = (
    f"WITH o AS ({accepted_sql(ORDERS)}), r AS (SELECT order_id, {parse_sql('review_score', 'smallint')} AS score "
    "FROM (SELECT DISTINCT * FROM raw_order_reviews)), "
    "j AS (SELECT CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_estimated_delivery_date AS DATE) AS INTEGER) AS days_late, "
    "o.order_id, r.score FROM o LEFT JOIN (SELECT * FROM r WHERE score BETWEEN 1 AND 5) r ON o.order_id = r.order_id "
    "WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL) "
    "SELECT days_late, count(DISTINCT order_id) AS orders, count(DISTINCT order_id) FILTER (WHERE score IS NOT NULL) AS reviewed_orders, "
    "count(score) AS reviews, avg(score) AS mean_score FROM j GROUP BY days_late"
)
BUILD_FACT_ORDERS_SQL = (
    f"WITH o AS ({accepted_sql(ORDERS)}), c AS ({accepted_sql(CUSTOMERS)}), p AS ({RECONCILE_ORDER_PAYMENTS_SQL}), "
    f"i AS (SELECT order_id, count(*) AS items, sum(price + freight_value) AS value FROM ({accepted_sql(ORDER_ITEMS)}) GROUP BY order_id) "
    f"SELECT o.order_id, customer_unique_id, customer_state, order_status, {date_key_sql('order_purchase_timestamp')} AS purchase_date_key, "
    f"{date_key_sql('order_approved_at')} AS approved_date_key, {date_key_sql('order_delivered_carrier_date')} AS carrier_date_key, "
    f"{date_key_sql('order_delivered_customer_date')} AS delivered_date_key, {date_key_sql('order_estimated_delivery_date')} AS estimated_date_key, "
    "coalesce(items, 0) AS items, CAST(coalesce(value, 0) AS DECIMAL(21,2)) AS order_value, paid_value "
    "FROM o LEFT JOIN c ON c.customer_id = o.customer_id LEFT JOIN i ON i.order_id = o.order_id LEFT JOIN p ON p.order_id = o.order_id"
)
DAILY_ORDER_BACKLOG_SQL = (
    "WITH d AS (SELECT order_status, CAST(order_purchase_timestamp AS DATE) AS p, CAST(order_delivered_carrier_date AS DATE) AS h, "
    f"CAST(order_delivered_customer_date AS DATE) AS v FROM ({accepted_sql(ORDERS)})), "
    "cal AS (SELECT CAST(unnest(generate_series(min(p), max(p), INTERVAL 1 DAY)) AS DATE) AS day FROM d) "
    "SELECT day, count(*) FILTER (WHERE p = day) AS purchased, count(*) FILTER (WHERE h = day) AS handed_over, "
    "count(*) FILTER (WHERE v = day) AS delivered, "
    "count(*) FILTER (WHERE p <= day AND NOT coalesce(h <= day, false) AND NOT coalesce(v <= day, false) "
    "AND order_status NOT IN ('canceled', 'unavailable')) AS waiting, "
    "count(*) FILTER (WHERE h <= day AND NOT coalesce(v <= day, false)) AS in_transit FROM cal CROSS JOIN d GROUP BY day"
)
