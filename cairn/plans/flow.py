"""The whole warehouse flow: land feed files, stage with quarantine, build dimensions and the fact.

Each layer is written before the next one reads it, so every step starts from stored tables
(lineage is cut at each layer and a failed step can be rerun on its own).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import warehouse as W
from cairn.plans.staging import stage_feeds
from cairn.session import run_side_by_side
from cairn.sources.csv_feeds import load_raw_layer
from cairn.sources.tables import read_table, replace_table, table_path, write_counted
from cairn.tables import CATEGORY_TRANSLATION, CUSTOMERS, FEEDS, ORDER_ITEMS, ORDERS, PRODUCTS


def build_warehouse(
    spark: SparkSession,
    feed_dir: str,
    warehouse_dir: str,
    on_error: str = "quarantine",
    loaded_at: datetime | None = None,
    file_names: dict[str, str] | None = None,
) -> DataFrame:
    """Run the flow into ``warehouse_dir``; returns ``(layer, table_name, rows)`` per written table.

    Layers: ``raw`` (feeds as text), ``stg`` and ``quarantine`` (staged and rejected rows) and
    ``dwh`` (``dim_customer``, ``dim_product``, ``dim_date``, and ``fact_sales`` partitioned by
    purchase month).
    """
    loaded = load_raw_layer(spark, feed_dir, warehouse_dir, FEEDS, file_names).collect()
    raw_dir = table_path(warehouse_dir, "raw", "")
    _, staged_counts = stage_feeds(spark, raw_dir, FEEDS, warehouse_dir, on_error, loaded_at)

    def stg(feed):
        return read_table(spark, warehouse_dir, "stg", feed.staged_name).drop("loaded_at")

    orders, customers, items = stg(ORDERS), stg(CUSTOMERS), stg(ORDER_ITEMS)
    dims = {
        "dim_customer": W.dim_customer(customers, orders),
        "dim_product": W.dim_product(stg(PRODUCTS), stg(CATEGORY_TRANSLATION)),
        "dim_date": W.dim_date([F.col("order_purchase_timestamp"), F.col("shipping_limit_date")], orders, items),
    }
    fact = W.with_purchase_month(W.fact_sales(items, orders, customers))
    rows = [("raw", r.table_name, r.rows) for r in loaded]
    rows += [("stg", f.staged_name, a) for f, (a, _) in zip(FEEDS, staged_counts)]
    rows += [("quarantine", f.staged_name, r) for f, (_, r) in zip(FEEDS, staged_counts)]
    fact_path = table_path(warehouse_dir, "dwh", "fact_sales")
    writes = [lambda n=n, d=d: replace_table(d, warehouse_dir, "dwh", n) for n, d in dims.items()]
    writes.append(lambda: write_counted(fact, fact_path, partition_by=["purchase_month"]))
    counts = run_side_by_side(writes)
    rows += [("dwh", name, n) for name, n in zip([*dims, "fact_sales"], counts)]
    return spark.createDataFrame(rows, "layer string, table_name string, rows bigint")
