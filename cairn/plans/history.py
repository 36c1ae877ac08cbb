"""Jobs over time: adding late deliveries to the stored fact, sizing look-back windows, and address history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.parsing import parse_timestamp
from cairn.operators import warehouse as W
from cairn.operators.history import customer_history, sales_by_address
from cairn.operators.loads import add_to_partitions, late_arrivals
from cairn.operators.joins import join_checked, materialize
from cairn.operators.staging import accepted
from cairn.plans.sql_text import accepted_sql, parse_sql
from cairn.plans.warehouse import BUILD_FACT_SALES_SQL, staged, staged_many, write_table
from cairn.session import new_run_dir
from cairn.sources.tables import read_raw, table_path, write_counted
from cairn.streaming.hourly import follow_hourly_sales, hourly_sales
from cairn.tables import CUSTOMERS, ORDER_ARRIVALS, ORDER_ITEMS, ORDERS

# Orders received before this belong to the first load.
FIRST_LOAD_UNTIL = "2023-07-01 00:00:00"


def _received(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each order was first received; deliveries without a readable time are left out."""
    log = read_raw(spark, data_dir, ORDER_ARRIVALS).select("order_id", parse_timestamp("received_at").alias("received_at"))
    return log.where("order_id IS NOT NULL AND received_at IS NOT NULL").groupBy("order_id").agg(F.min("received_at").alias("received_at"))


def add_orders_to_fact(orders: DataFrame, items: DataFrame, customers: DataFrame, fact_path: str) -> int:
    """Add the sales of newly delivered orders to the stored fact; returns the rows added.

    Only purchase months that gain rows are rewritten, and rows that are already stored aren't added again.
    """
    new = W.with_purchase_month(W.fact_sales(items, orders, customers))
    return add_to_partitions(new, fact_path, ["order_id", "order_item_id"], "purchase_month")


def refresh_fact_incrementally(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, until: str = FIRST_LOAD_UNTIL
) -> DataFrame:
    """Store the fact of the orders received before ``until``, then add all others; rows per purchase month and load."""
    fact_path = table_path(warehouse_dir or new_run_dir(spark, "fact_sales"), "dwh", "fact_sales")
    raw = read_raw(spark, data_dir, ORDERS)
    early = _received(spark, data_dir).where(F.col("received_at") < F.lit(until).cast("timestamp_ntz")).select("order_id")
    early = materialize(early, "early-orders")
    items, customers = (materialize(t, "staged") for t in staged_many(spark, data_dir, ORDER_ITEMS, CUSTOMERS))
    # All copies of an order share a load, so the rule on repeated keys decides alike in each load and in all orders.
    first = accepted(raw.join(early, "order_id", "left_semi").select(*raw.columns), ORDERS)
    first = W.with_purchase_month(W.fact_sales(items, first, customers))
    write_counted(first, fact_path, partition_by=["purchase_month"])

    def stored() -> DataFrame:
        fact = spark.read.schema(first.schema).parquet(fact_path)
        return fact.groupBy("purchase_month").agg(F.count(F.lit(1)).alias("rows"), F.sum("price").cast("decimal(20,2)").alias("total_price"))

    before = materialize(stored().select("purchase_month", F.col("rows").alias("first_load_rows")), "rows-of-first-load")
    add_orders_to_fact(accepted(raw.join(early, "order_id", "left_anti").select(*raw.columns), ORDERS), items, customers, fact_path)
    first_rows = F.coalesce("first_load_rows", F.lit(0))
    return stored().join(before, "purchase_month", "left").select(
        F.make_date((F.col("purchase_month") / 100).cast("int"), F.col("purchase_month") % 100, F.lit(1)).alias("purchase_month"),
        first_rows.alias("first_load_rows"), (F.col("rows") - first_rows).alias("added_rows"), F.col("rows").alias("total_rows"), "total_price",
    )


def late_arriving_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted orders received after others that were purchased later, with the look-back that would have caught them."""
    orders = staged(spark, data_dir, ORDERS).select("order_id", "order_purchase_timestamp")
    return late_arrivals(join_checked(orders, _received(spark, data_dir), "order_id", "inner"))


def build_dim_customer_history(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Customer dimension that keeps address history: one row per person and period at one address."""
    dim = customer_history(*staged_many(spark, data_dir, CUSTOMERS, ORDERS))
    return write_table(spark, dim, warehouse_dir, "dim_customer_history")


def sales_by_address_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per buyer's state at the time and now, to show what overwriting addresses shifts."""
    items, orders, customers = staged_many(spark, data_dir, ORDER_ITEMS, ORDERS, CUSTOMERS)
    history = customer_history(customers, orders).select("customer_unique_id", "version", "customer_state", "valid_from", "is_current")
    history = materialize(history, "customer-history")
    return sales_by_address(W.fact_sales(items, orders, customers, ("order_purchase_timestamp",)), history)


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sales fact in order of arrival, one year of deliveries at a time; on-time and late sales per hour.

    Each delivery ends and restarts the stream.  Sales of orders that were never logged come last.
    """
    root = new_run_dir(spark, "stream_hourly_sales")
    items, orders, customers = staged_many(spark, data_dir, ORDER_ITEMS, ORDERS, CUSTOMERS)
    times = orders.select("order_id", F.col("order_purchase_timestamp").alias("purchased_at"))
    times = times.join(_received(spark, data_dir), "order_id", "left")
    at = F.coalesce("received_at", F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")).alias("received_at")
    sales = materialize(W.fact_sales(items, orders, customers).join(times, "order_id").select("purchased_at", at, "price"), "received-sales")
    sales.where("false").write.parquet(f"{root}/landing")
    source = spark.readStream.schema(sales.schema).parquet(f"{root}/landing")
    # One row per year.
    for year, in sales.select(F.year("received_at")).distinct().orderBy(F.year("received_at")).collect() or [(None,)]:
        sales.where(F.year("received_at") == year).write.mode("append").parquet(f"{root}/landing")
        follow_hourly_sales(source, f"{root}/sink", f"{root}/checkpoint")
    return hourly_sales(spark, f"{root}/sink")


_RECEIVED_SQL = (
    f"r AS (SELECT order_id, min({parse_sql('received_at', 'timestamp')}) AS received_at FROM raw_order_arrivals "
    f"WHERE order_id IS NOT NULL AND {parse_sql('received_at', 'timestamp')} IS NOT NULL GROUP BY order_id)"
)
REFRESH_FACT_INCREMENTALLY_SQL = (
    f"WITH {_RECEIVED_SQL}, fact AS ({BUILD_FACT_SALES_SQL}), "
    f"l AS (SELECT fact.*, coalesce(r.received_at < TIMESTAMP '{FIRST_LOAD_UNTIL}', false) AS early "
    "FROM fact LEFT JOIN r ON fact.order_id = r.order_id) "
    "SELECT make_date(date_key // 10000, date_key // 100 % 100, 1) AS purchase_month, count(*) FILTER (WHERE early) AS first_load_rows, "
    "count(*) FILTER (WHERE NOT early) AS added_rows, count(*) AS total_rows, CAST(sum(price) AS DECIMAL(20,2)) AS total_price "
    "FROM l GROUP BY 1"
)
LATE_ARRIVING_ORDERS_SQL = (
    f"WITH {_RECEIVED_SQL}, o AS ({accepted_sql(ORDERS)}), "
    "c AS (SELECT o.order_id, o.order_purchase_timestamp AS bought, r.received_at FROM o JOIN r ON o.order_id = r.order_id), "
    "w AS (SELECT *, min(received_at) OVER (ORDER BY bought RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND UNBOUNDED FOLLOWING) AS overtaken_at, "
    "max(bought) OVER (ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS newest FROM c) "
    "SELECT order_id, bought AS order_purchase_timestamp, received_at, overtaken_at, "
    "(epoch_us(received_at) - epoch_us(overtaken_at)) / 86400000000.0 AS days_late, newest AS newest_purchase_before, "
    "(epoch_us(newest) - epoch_us(bought)) / 86400000000.0 AS lookback_days FROM w WHERE overtaken_at < received_at"
)
BUILD_DIM_CUSTOMER_HISTORY_SQL = (
    f"WITH o AS ({accepted_sql(ORDERS)}), c AS ({accepted_sql(CUSTOMERS)}), "
    "b AS (SELECT c.*, o.order_id, o.order_purchase_timestamp AS bought, ROW(customer_zip_code_prefix, customer_city, customer_state) AS address "
    "FROM o JOIN c ON o.customer_id = c.customer_id), "
    "s AS (SELECT *, row_number() OVER w > 1 AND address IS NOT DISTINCT FROM lag(address) OVER w AS same "
    "FROM b WINDOW w AS (PARTITION BY customer_unique_id ORDER BY bought, customer_id, order_id)), "
    "v AS (SELECT *, CAST(count(*) FILTER (WHERE NOT same) OVER (PARTITION BY customer_unique_id ORDER BY bought, customer_id, order_id) AS INTEGER) "
    "AS version FROM s), "
    "g AS (SELECT customer_unique_id, version, any_value(customer_zip_code_prefix) AS customer_zip_code_prefix, "
    "any_value(customer_city) AS customer_city, any_value(customer_state) AS customer_state, min(bought) AS valid_from, count(*) AS orders "
    "FROM v GROUP BY customer_unique_id, version) "
    "SELECT customer_unique_id, version, customer_zip_code_prefix, customer_city, customer_state, valid_from, "
    "lead(valid_from) OVER n AS valid_to, lead(version) OVER n IS NULL AS is_current, orders "
    "FROM g WINDOW n AS (PARTITION BY customer_unique_id ORDER BY version)"
)
SALES_BY_ADDRESS_AT_PURCHASE_SQL = (
    f"WITH h AS ({BUILD_DIM_CUSTOMER_HISTORY_SQL}), fact AS ({BUILD_FACT_SALES_SQL}), o AS ({accepted_sql(ORDERS)}) "
    "SELECT v.customer_state AS state_at_purchase, n.customer_state AS current_state, count(*) AS items, "
    "count(DISTINCT fact.order_id) AS orders, count(DISTINCT fact.customer_unique_id) AS customers, "
    "CAST(sum(price) AS DECIMAL(20,2)) AS total_price, CAST(sum(freight_value) AS DECIMAL(20,2)) AS total_freight "
    "FROM fact JOIN o ON o.order_id = fact.order_id "
    "JOIN h v ON v.customer_unique_id = fact.customer_unique_id AND v.valid_from <= o.order_purchase_timestamp "
    "AND (v.valid_to > o.order_purchase_timestamp OR v.valid_to IS NULL) "
    "JOIN h n ON n.customer_unique_id = fact.customer_unique_id AND n.is_current GROUP BY 1, 2"
)
STREAM_HOURLY_SALES_SQL = (
    f"WITH {_RECEIVED_SQL}, fact AS ({BUILD_FACT_SALES_SQL}), o AS ({accepted_sql(ORDERS)}), "
    "s AS (SELECT o.order_purchase_timestamp AS bought, coalesce(r.received_at, TIMESTAMP '9999-12-31') AS received, price "
    "FROM fact JOIN o ON o.order_id = fact.order_id LEFT JOIN r ON r.order_id = fact.order_id), "
    "w AS (SELECT date_trunc('hour', bought) AS hour, price, coalesce(max(bought) OVER (ORDER BY received "
    "RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) >= date_trunc('hour', bought) + INTERVAL 49 HOUR, false) AS late FROM s) "
    "SELECT hour, count(*) FILTER (WHERE NOT late) AS items, CAST(coalesce(sum(price) FILTER (WHERE NOT late), 0) AS DECIMAL(20,2)) AS total_price, "
    "count(*) FILTER (WHERE late) AS late_items, CAST(coalesce(sum(price) FILTER (WHERE late), 0) AS DECIMAL(20,2)) AS late_price FROM w GROUP BY hour"
)
