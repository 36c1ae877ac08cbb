"""Reading and replacing the warehouse's Parquet tables, layer by layer.

A warehouse root holds one folder per layer (``raw``, ``stg``, ``quarantine``, ``dwh``) and one
Parquet table per name inside it.  Refreshes overwrite the whole table, so a rerun never doubles
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cairn.tables import Feed


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def read_raw(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """A raw feed table ``<data_dir>/<raw_name>.parquet`` with its all-text schema."""
    return spark.read.schema(feed.raw_schema).parquet(f"{data_dir.rstrip('/')}/{feed.raw_name}.parquet")


def replace_table(df: DataFrame, root: str, layer: str, name: str) -> int:
    """Full refresh of one table: overwrite ``<root>/<layer>/<name>``; returns the rows written."""
    return write_counted(df, table_path(root, layer, name))


def read_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, layer, name))


def write_counted(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None, only_partitions: bool = False
) -> int:
    """Write ``df`` as Parquet and return the rows written, counted during the write itself.

    The count is an observed metric of the write job, so no second pass over the data or the
    written files is needed.  Rows of a partitioned table are gathered by partition first, so that
    the number of files doesn't grow as tasks times partitions; large partitions are split.
    ``only_partitions`` replaces the partitions that ``df`` has rows of and leaves all others.
    """
    seen = Observation()
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic" if only_partitions else "static")
    writer.parquet(path)
    return int(seen.get["rows"])


# Of the stored sales fact, which has no file that tells its columns while it has no rows.
FACT_SCHEMA = (
    "order_id string, order_item_id smallint, customer_unique_id string, product_id string, seller_id string, date_key int, "
    "order_status string, customer_state string, customer_city string, price decimal(10,2), freight_value decimal(10,2), purchase_month int"
)
WAREHOUSE_TABLES = ("dim_customer", "dim_product", "dim_date", "fact_sales")


def register_layers(spark: SparkSession, warehouse_root: str) -> list[str]:
    """Register the tables present under a warehouse root as temporary views; returns their names.

    Raw tables keep their names (``raw_orders``); staged and quarantined tables are prefixed with
    their layer (``stg_orders``, ``quarantine_orders``); warehouse tables keep theirs
    (``dim_customer``, ``fact_sales``).  Views only point at the Parquet folders: nothing is read
    until a query runs.  Tables not written yet are skipped.
    """
    from pyspark.errors import AnalysisException

    from cairn.tables import FEEDS

    candidates = [(f.raw_name, table_path(warehouse_root, "raw", f"{f.raw_name}.parquet")) for f in FEEDS]
    candidates += [
        (f"{layer}_{f.staged_name}", table_path(warehouse_root, layer, f.staged_name))
        for layer in ("stg", "quarantine")
        for f in FEEDS
    ]
    candidates += [(name, table_path(warehouse_root, "dwh", name)) for name in WAREHOUSE_TABLES]
    names = []
    for view, path in candidates:
        try:
            reader = spark.read.schema(FACT_SCHEMA) if view == "fact_sales" else spark.read
            reader.parquet(path).createOrReplaceTempView(view)
        except AnalysisException:
            continue
        names.append(view)
    return names
