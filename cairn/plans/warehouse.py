"""Warehouse jobs: dimensions, the sales fact, reconciliation, calendar coverage and sales marts.

Each job stages the feeds it needs (accepted rows only), builds its table or mart lazily, and
returns it; the ``build_*`` jobs also write their table under the warehouse root's ``dwh`` layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import warehouse as W
from cairn.operators.staging import accepted
from cairn.plans.sql_text import accepted_sql, date_key_sql
from cairn.session import new_run_dir, run_side_by_side
from cairn.sources.tables import read_raw, write_counted
from cairn.tables import CATEGORY_TRANSLATION, CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Feed

# English names for categories that the translation feed lacks.
MANUAL_TRANSLATIONS = {
    "artesanato_regional": "regional_crafts",
    "kits_presente_local": "local_gift_kits",
    "relogios_joias": "watches_jewellery",
}


def staged(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Accepted rows of one feed, typed and renamed, computed from its raw table."""
    return accepted(read_raw(spark, data_dir, feed), feed)


def staged_many(spark: SparkSession, data_dir: str, *feeds: Feed) -> list[DataFrame]:
    """Accepted rows of several feeds; their repeated-key checks run side by side."""
    return run_side_by_side([lambda f=f: staged(spark, data_dir, f) for f in feeds])


def write_table(
    spark: SparkSession,
    df: DataFrame,
    warehouse_dir: str | None,
    name: str,
    partition_by: list[str] | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Write one warehouse table under ``dwh`` and return it read back."""
    root = warehouse_dir or new_run_dir(spark, name)
    path = f"{root.rstrip('/')}/dwh/{name}"
    write_counted(df, path, partition_by=partition_by)
    # An empty partitioned table has no file that could tell its columns.
    return spark.read.schema(df.schema).parquet(path).select(*(columns or df.columns))


def fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item-grain sales fact, lazily, from the raw tables."""
    return W.fact_sales(*staged_many(spark, data_dir, ORDER_ITEMS, ORDERS, CUSTOMERS))


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.dim_product(*staged_many(spark, data_dir, PRODUCTS, CATEGORY_TRANSLATION))


def fact_and_products(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The sales fact and the product dimension, lazily, with all five feeds staged side by side."""
    items, orders, customers, products, translations = staged_many(
        spark, data_dir, ORDER_ITEMS, ORDERS, CUSTOMERS, PRODUCTS, CATEGORY_TRANSLATION
    )
    return W.fact_sales(items, orders, customers), W.dim_product(products, translations)


def build_dim_customer(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Customer dimension: one row per person, address of the account of their latest purchase."""
    dim = W.dim_customer(*staged_many(spark, data_dir, CUSTOMERS, ORDERS))
    return write_table(spark, dim, warehouse_dir, "dim_customer")


def build_dim_date(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Calendar from the first purchase to the last purchase or shipping limit, without gaps."""
    dim = W.dim_date(
        [F.col("order_purchase_timestamp"), F.col("shipping_limit_date")],
        *staged_many(spark, data_dir, ORDERS, ORDER_ITEMS),
    )
    return write_table(spark, dim, warehouse_dir, "dim_date")


def build_dim_product(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Product dimension with a default category and an English category name."""
    return write_table(spark, product_dimension(spark, data_dir), warehouse_dir, "dim_product")


def build_dim_category(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, manual: dict[str, str] = MANUAL_TRANSLATIONS
) -> DataFrame:
    """Category dimension: English names from the feed, then from ``manual``; products without a category stay apart."""
    dim = W.dim_category(*staged_many(spark, data_dir, PRODUCTS, CATEGORY_TRANSLATION), manual)
    return write_table(spark, dim, warehouse_dir, "dim_category")


def build_fact_sales(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Sales fact at item grain: accepted items of accepted orders of accepted accounts.

    Stored partitioned by purchase month (``purchase_month=yyyymm`` folders).
    """
    fact = W.with_purchase_month(fact_rows(spark, data_dir))
    return write_table(spark, fact, warehouse_dir, "fact_sales", ["purchase_month"], W.FACT_COLUMNS)


def reconcile_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: accepted orders, orders in the fact, orders without items, items, fact rows."""
    orders, items, customers = staged_many(spark, data_dir, ORDERS, ORDER_ITEMS, CUSTOMERS)
    fact = W.fact_sales(items, orders, customers)
    return W.reconcile_fact(orders, items, fact)


def check_calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items whose shipping-limit day falls outside a calendar built from purchase dates."""
    orders, items = staged_many(spark, data_dir, ORDERS, ORDER_ITEMS)
    calendar = W.calendar_between(orders.select(F.to_date("order_purchase_timestamp").alias("date")))
    return W.date_coverage(items, "shipping_limit_date", calendar)


def sales_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows, distinct orders, revenue and freight per customer state."""
    return W.sales_by_geography(fact_rows(spark, data_dir), "state")


def sales_by_state_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows, distinct orders, revenue and freight per state and city."""
    return W.sales_by_geography(fact_rows(spark, data_dir), "city")


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows, distinct orders and persons, revenue and freight per purchase month."""
    fact = fact_rows(spark, data_dir).withColumns(
        {
            "year": (F.col("date_key") / 10000).cast("int"),
            "month": ((F.col("date_key") / 100).cast("int") % 100).cast("int"),
        }
    )
    return W.sales_summary(fact, ["year", "month"], distinct_customers=True)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first purchase and months since: the persons who buy again, and their share."""
    return W.cohort_retention(*staged_many(spark, data_dir, ORDERS, CUSTOMERS))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows, distinct orders, revenue and freight per English product category."""
    fact = W.with_english_category(*fact_and_products(spark, data_dir))
    return W.sales_summary(fact, ["product_category_name_english"])


def seller_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers ranked by revenue, with items, orders and freight; ties share a rank."""
    return W.seller_ranking(fact_rows(spark, data_dir))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best-selling products by revenue within each English category."""
    return W.top_products_by_category(*fact_and_products(spark, data_dir), 3)


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted order with accepted items: item count, goods value, freight and total."""
    return W.order_totals(*staged_many(spark, data_dir, ORDERS, ORDER_ITEMS))


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person: orders, items, spend, first and last purchase date, repeat buyer."""
    return W.customer_history(fact_rows(spark, data_dir))


def delivery_delay_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: delivered orders, late deliveries, late share and mean delivery days."""
    return W.delivery_delay(*staged_many(spark, data_dir, ORDERS, CUSTOMERS))


def orders_by_month_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted orders per purchase month and status."""
    return W.orders_by_month_status(staged(spark, data_dir, ORDERS))


def customer_address_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons whose accepted accounts carry more than one (zip prefix, city, state) address."""
    return W.address_changes(staged(spark, data_dir, CUSTOMERS))


def seller_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: items and orders, late hand-overs to the carrier, late deliveries to buyers."""
    return W.seller_delivery(*staged_many(spark, data_dir, ORDER_ITEMS, ORDERS))


def repeat_purchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase month: repeat orders, their persons, and days since each person's previous order."""
    return W.purchase_intervals(*staged_many(spark, data_dir, ORDERS, CUSTOMERS))


# --- statements of the same results in portable SQL ----------------------------------------

_STAGED_SQL = (
    f"WITH o AS ({accepted_sql(ORDERS)}), c AS ({accepted_sql(CUSTOMERS)}), i AS ({accepted_sql(ORDER_ITEMS)}), "
    f"p AS ({accepted_sql(PRODUCTS)}), t AS ({accepted_sql(CATEGORY_TRANSLATION)}), "
    "fact AS (SELECT i.order_id, i.order_item_id, c.customer_unique_id, i.product_id, i.seller_id, "
    f"{date_key_sql('o.order_purchase_timestamp')} AS date_key, o.order_status, c.customer_state, c.customer_city, "
    "i.price, i.freight_value FROM i JOIN o ON i.order_id = o.order_id JOIN c ON o.customer_id = c.customer_id), "
    "dimp AS (SELECT p.product_id, coalesce(p.product_category_name, 'unknown') AS product_category_name, "
    "CASE WHEN t.product_category_name_english IS NOT NULL THEN t.product_category_name_english "
    "WHEN coalesce(p.product_category_name, 'unknown') = 'unknown' THEN 'unknown' "
    "ELSE p.product_category_name END AS product_category_name_english, "
    "p.product_name_length, p.product_description_length, p.product_photos_qty, p.product_weight_g, "
    "p.product_length_cm, p.product_height_cm, p.product_width_cm FROM p LEFT JOIN t "
    "ON t.product_category_name = coalesce(p.product_category_name, 'unknown')), "
    "factc AS (SELECT fact.*, coalesce(dimp.product_category_name_english, 'unknown') AS product_category_name_english "
    "FROM fact LEFT JOIN dimp ON fact.product_id = dimp.product_id) "
)

_SUMS = "count(*) AS items, count(DISTINCT order_id) AS orders, "
_MONEY = "CAST(sum(price) AS DECIMAL(20,2)) AS total_price, CAST(sum(freight_value) AS DECIMAL(20,2)) AS total_freight"

BUILD_DIM_PRODUCT_SQL = _STAGED_SQL + "SELECT * FROM dimp"
BUILD_FACT_SALES_SQL = _STAGED_SQL + "SELECT * FROM fact"
BUILD_DIM_CUSTOMER_SQL = _STAGED_SQL + (
    ", pa AS (SELECT customer_id, min(order_purchase_timestamp) AS f, max(order_purchase_timestamp) AS l "
    "FROM o GROUP BY customer_id), "
    "acc AS (SELECT c.*, pa.f, pa.l FROM c LEFT JOIN pa ON c.customer_id = pa.customer_id), "
    "ranked AS (SELECT acc.*, row_number() OVER (PARTITION BY customer_unique_id "
    "ORDER BY (l IS NOT NULL) DESC, l DESC, customer_id DESC) AS rn, "
    "count(*) OVER (PARTITION BY customer_unique_id) AS n, min(f) OVER (PARTITION BY customer_unique_id) AS ff, "
    "max(l) OVER (PARTITION BY customer_unique_id) AS ll FROM acc) "
    "SELECT customer_unique_id, customer_id, customer_zip_code_prefix, customer_city, customer_state, "
    "n AS account_count, ff AS first_purchase_at, ll AS last_purchase_at FROM ranked WHERE rn = 1"
)
BUILD_DIM_DATE_SQL = _STAGED_SQL + (
    ", d AS (SELECT CAST(order_purchase_timestamp AS DATE) AS x FROM o UNION ALL "
    "SELECT CAST(shipping_limit_date AS DATE) FROM i), "
    "cal AS (SELECT CAST(unnest(generate_series(min(x), max(x), INTERVAL 1 DAY)) AS DATE) AS date FROM d) "
    f"SELECT {date_key_sql('date')} AS date_key, date, CAST(year(date) AS INTEGER) AS year, "
    "CAST(quarter(date) AS INTEGER) AS quarter, CAST(month(date) AS INTEGER) AS month, "
    "CAST(day(date) AS INTEGER) AS day FROM cal"
)
RECONCILE_FACT_SALES_SQL = _STAGED_SQL + (
    "SELECT (SELECT count(*) FROM o) AS orders, (SELECT count(DISTINCT order_id) FROM fact) AS orders_in_fact, "
    "(SELECT count(*) FROM o WHERE NOT EXISTS (SELECT 1 FROM i WHERE i.order_id = o.order_id)) AS orders_without_items, "
    "(SELECT count(*) FROM i) AS items, (SELECT count(*) FROM fact) AS fact_rows"
)
CHECK_CALENDAR_COVERAGE_SQL = _STAGED_SQL + (
    ", span AS (SELECT min(CAST(order_purchase_timestamp AS DATE)) AS lo, max(CAST(order_purchase_timestamp AS DATE)) AS hi FROM o), "
    "outside AS (SELECT CAST(shipping_limit_date AS DATE) AS d FROM i, span WHERE CAST(shipping_limit_date AS DATE) < lo "
    "OR CAST(shipping_limit_date AS DATE) > hi OR lo IS NULL) "
    "SELECT count(*) AS outside_rows, min(d) AS first_outside, max(d) AS last_outside FROM outside"
)
SALES_BY_STATE_SQL = _STAGED_SQL + f"SELECT customer_state, {_SUMS}{_MONEY} FROM fact GROUP BY customer_state"
SALES_BY_STATE_CITY_SQL = _STAGED_SQL + (
    f"SELECT customer_state, customer_city, {_SUMS}{_MONEY} FROM fact GROUP BY customer_state, customer_city"
)
SALES_BY_MONTH_SQL = _STAGED_SQL + (
    "SELECT CAST(date_key // 10000 AS INTEGER) AS year, CAST(date_key // 100 % 100 AS INTEGER) AS month, "
    f"{_SUMS}count(DISTINCT customer_unique_id) AS customers, {_MONEY} FROM fact GROUP BY ALL"
)
SALES_BY_CATEGORY_SQL = _STAGED_SQL + (
    f"SELECT product_category_name_english, {_SUMS}{_MONEY} FROM factc GROUP BY product_category_name_english"
)
SELLER_SALES_RANKING_SQL = _STAGED_SQL + (
    f", s AS (SELECT seller_id, {_SUMS}{_MONEY} FROM fact GROUP BY seller_id) "
    "SELECT s.*, CAST(rank() OVER (ORDER BY total_price DESC NULLS LAST) AS INTEGER) AS sales_rank FROM s"
)
TOP_PRODUCTS_BY_CATEGORY_SQL = _STAGED_SQL + (
    ", pp AS (SELECT product_category_name_english, product_id, count(*) AS items, "
    "CAST(sum(price) AS DECIMAL(20,2)) AS total_price FROM factc GROUP BY ALL), "
    "r AS (SELECT pp.*, CAST(row_number() OVER (PARTITION BY product_category_name_english "
    "ORDER BY total_price DESC, product_id ASC) AS INTEGER) AS category_rank FROM pp) "
    "SELECT product_category_name_english, category_rank, product_id, items, total_price FROM r WHERE category_rank <= 3"
)
ORDER_TOTALS_SQL = _STAGED_SQL + (
    ", per AS (SELECT order_id, count(*) AS item_count, CAST(sum(price) AS DECIMAL(20,2)) AS goods_value, "
    "CAST(sum(freight_value) AS DECIMAL(20,2)) AS freight FROM i GROUP BY order_id) "
    "SELECT o.order_id, o.order_status, o.order_purchase_timestamp, per.item_count, per.goods_value, per.freight, "
    "CAST(per.goods_value + per.freight AS DECIMAL(21,2)) AS order_value FROM o JOIN per ON o.order_id = per.order_id"
)
CUSTOMER_ORDER_HISTORY_SQL = _STAGED_SQL + (
    "SELECT customer_unique_id, count(DISTINCT order_id) AS orders, count(*) AS items, "
    "CAST(sum(price + freight_value) AS DECIMAL(21,2)) AS total_spent, "
    "strptime(CAST(min(date_key) AS VARCHAR), '%Y%m%d')::DATE AS first_purchase_date, "
    "strptime(CAST(max(date_key) AS VARCHAR), '%Y%m%d')::DATE AS last_purchase_date, "
    "count(DISTINCT order_id) > 1 AS repeat_buyer FROM fact GROUP BY customer_unique_id"
)
DELIVERY_DELAY_BY_STATE_SQL = _STAGED_SQL + (
    ", dd AS (SELECT c.customer_state, o.order_delivered_customer_date > o.order_estimated_delivery_date AS late, "
    "epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp) AS micros "
    "FROM o JOIN c ON o.customer_id = c.customer_id WHERE o.order_status = 'delivered' "
    "AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL) "
    "SELECT customer_state, count(*) AS delivered_orders, count(*) FILTER (WHERE late) AS late_orders, "
    "CAST(count(*) FILTER (WHERE late) AS DOUBLE) / count(*) AS late_share, "
    "CAST(sum(CAST(micros AS DECIMAL(38,0))) AS DOUBLE) / count(micros) / 86400000000.0 AS mean_delivery_days "
    "FROM dd GROUP BY customer_state"
)
ORDERS_BY_MONTH_STATUS_SQL = _STAGED_SQL + (
    "SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year, CAST(month(order_purchase_timestamp) AS INTEGER) AS month, "
    "order_status, count(*) AS orders FROM o GROUP BY ALL"
)
CUSTOMER_ADDRESS_CHANGES_SQL = _STAGED_SQL + (
    "SELECT customer_unique_id, count(*) AS accounts, "
    "count(DISTINCT ROW(customer_zip_code_prefix, customer_city, customer_state)) AS addresses, "
    "count(DISTINCT customer_state) AS states FROM c GROUP BY customer_unique_id "
    "HAVING count(DISTINCT ROW(customer_zip_code_prefix, customer_city, customer_state)) > 1"
)
SELLER_DELIVERY_PERFORMANCE_SQL = _STAGED_SQL + (
    ", j AS (SELECT i.seller_id, i.order_id, i.shipping_limit_date, o.order_status, o.order_delivered_carrier_date, "
    "o.order_delivered_customer_date, o.order_estimated_delivery_date FROM i JOIN o ON i.order_id = o.order_id) "
    "SELECT seller_id, count(*) AS items, count(DISTINCT order_id) AS orders, "
    "count(*) FILTER (WHERE order_delivered_carrier_date > shipping_limit_date) AS late_handover_items, "
    "count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL "
    "AND order_estimated_delivery_date IS NOT NULL) AS delivered_orders, "
    "count(DISTINCT order_id) FILTER (WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL "
    "AND order_estimated_delivery_date IS NOT NULL "
    "AND order_delivered_customer_date > order_estimated_delivery_date) AS late_orders FROM j GROUP BY seller_id"
)
REPEAT_PURCHASE_INTERVAL_SQL = _STAGED_SQL + (
    ", po AS (SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp FROM o "
    "JOIN c ON o.customer_id = c.customer_id), "
    "lagged AS (SELECT *, lag(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id "
    "ORDER BY order_purchase_timestamp, order_id) AS prev FROM po), "
    "r AS (SELECT customer_unique_id, order_purchase_timestamp AS ts, "
    "epoch_us(order_purchase_timestamp) - epoch_us(prev) AS micros FROM lagged WHERE prev IS NOT NULL) "
    "SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, count(*) AS repeat_orders, "
    "count(DISTINCT customer_unique_id) AS persons, "
    "CAST(sum(CAST(micros AS DECIMAL(38,0))) AS DOUBLE) / count(micros) / 86400000000.0 AS mean_days_since_previous, "
    "min(micros) / 86400000000.0 AS min_days_since_previous, max(micros) / 86400000000.0 AS max_days_since_previous "
    "FROM r GROUP BY ALL"
)
BUILD_DIM_CATEGORY_SQL = (
    f"WITH p AS ({accepted_sql(PRODUCTS)}), t AS ({accepted_sql(CATEGORY_TRANSLATION)}), "
    f"m AS (SELECT * FROM (VALUES {', '.join(map(str, MANUAL_TRANSLATIONS.items()))}) v(name, english)), "
    "names AS (SELECT product_category_name AS name FROM p UNION SELECT product_category_name FROM t) "
    "SELECT n.name AS product_category_name, "
    "coalesce(t.product_category_name_english, m.english, n.name) AS product_category_name_english, "
    "CASE WHEN t.product_category_name IS NOT NULL THEN 'feed' WHEN m.name IS NOT NULL THEN 'manual' ELSE 'none' END "
    "AS translation_source, "
    "(SELECT count(*) FROM p WHERE p.product_category_name IS NOT DISTINCT FROM n.name) AS products "
    "FROM names n LEFT JOIN t ON t.product_category_name = n.name LEFT JOIN m ON m.name = n.name"
)
CUSTOMER_COHORT_RETENTION_SQL = (
    f"WITH o AS ({accepted_sql(ORDERS)}), c AS ({accepted_sql(CUSTOMERS)}), "
    "b AS (SELECT DISTINCT customer_unique_id AS person, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS bought "
    "FROM o JOIN c ON o.customer_id = c.customer_id), "
    "f AS (SELECT person, min(bought) AS cohort_month FROM b GROUP BY person), "
    "s AS (SELECT cohort_month, count(*) AS cohort_persons FROM f GROUP BY cohort_month) "
    "SELECT cohort_month, CAST(date_diff('month', cohort_month, bought) AS INTEGER) AS months_since, cohort_persons, "
    "count(*) AS active_persons, CAST(count(*) AS DOUBLE) / cohort_persons AS retention "
    "FROM b JOIN f USING (person) JOIN s USING (cohort_month) GROUP BY cohort_month, bought, cohort_persons"
)
