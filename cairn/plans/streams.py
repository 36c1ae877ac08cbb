"""Streaming jobs over the raw feed tables, run to completion over the files present.

Each job treats the feed table's files in ``data_dir`` as a stream, keeps its progress in a fresh
checkpoint folder under the shared folder, and returns what its sink holds afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.plans.sql_text import parse_sql, rule_conditions_sql
from cairn.session import new_run_dir
from cairn.streaming import jobs as J
from cairn.tables import ORDER_ITEMS, ORDERS


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.read_table_stream(spark, data_dir, ORDER_ITEMS)


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.read_table_stream(spark, data_dir, ORDERS)


def stream_validate_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed items passing the per-row rules, each distinct raw row once; bad rows go to quarantine."""
    root = new_run_dir(spark, "stream_validate_order_items")
    J.validate_items(_items(spark, data_dir), f"{root}/staged", f"{root}/quarantine", f"{root}/checkpoints")
    return spark.read.parquet(f"{root}/staged")


def stream_daily_item_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items and revenue per shipping-limit day, maintained as items stream in."""
    root = new_run_dir(spark, "stream_daily_item_revenue")
    J.daily_item_revenue(_items(spark, data_dir), f"{root}/sink", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/sink")


def stream_order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of raw orders per status."""
    root = new_run_dir(spark, "stream_order_status_counts")
    J.status_counts(_orders(spark, data_dir), f"{root}/sink", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/sink")


def stream_orders_without_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per status, order rows that no streamed item references."""
    root = new_run_dir(spark, "stream_orders_without_items")
    J.track_orders_without_items(_orders(spark, data_dir), _items(spark, data_dir), f"{root}/sink", f"{root}/checkpoint")
    return J.orders_without_items(spark, f"{root}/sink")


def _typed_items_sql() -> str:
    cols = ", ".join(
        f"{parse_sql(c.name, c.kind)} AS {c.name}" if c.typed else c.name for c in ORDER_ITEMS.columns
    )
    broken = " OR ".join(cond for _, cond in rule_conditions_sql(ORDER_ITEMS))
    return f"SELECT {cols} FROM (SELECT DISTINCT * FROM raw_order_items) WHERE NOT ({broken})"


STREAM_VALIDATE_ORDER_ITEMS_SQL = _typed_items_sql()
_DAY = f"CAST({parse_sql('shipping_limit_date', 'timestamp')} AS DATE)"
_PRICE = parse_sql("price", "decimal")
STREAM_DAILY_ITEM_REVENUE_SQL = (
    f"SELECT {_DAY} AS day, count(*) AS items, CAST(sum({_PRICE}) AS DECIMAL(20,2)) AS total_price "
    f"FROM raw_order_items WHERE {_DAY} IS NOT NULL AND {_PRICE} IS NOT NULL GROUP BY 1"
)
STREAM_ORDER_STATUS_COUNTS_SQL = "SELECT order_status, count(*) AS occurrences FROM raw_orders GROUP BY order_status"
STREAM_ORDERS_WITHOUT_ITEMS_SQL = (
    "SELECT o.order_status, count(*) AS orders FROM raw_orders o WHERE o.order_id IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM raw_order_items i WHERE i.order_id = o.order_id) GROUP BY o.order_status"
)
