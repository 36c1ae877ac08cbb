"""Loads that add to a stored table, and orders that arrive out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.joins import materialize, materialize_counted
from cairn.operators.ranking import extreme_beyond
from cairn.sources.tables import write_counted

MICROS_PER_DAY = 86_400_000_000.0


def days_between(start: str, end: str) -> Column:
    """Days from one timestamp to another, fractions kept."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(MICROS_PER_DAY)


def add_to_partitions(new: DataFrame, path: str, keys: list[str], partition: str) -> int:
    """Add the rows of ``new`` whose ``keys`` aren't stored yet to the table at ``path``; returns how many.

    The table is stored partitioned by the column ``partition``, which ``keys`` determine.  Only partitions that gain
    rows are rewritten; the files of all others stay as they are.  A repeated load adds nothing, also
    after a load that ended halfway.  Partitions to rewrite are written elsewhere first, so that
    none is read while it is replaced.
    """
    new = materialize(new, "new-rows")
    stored = new.sparkSession.read.schema(new.schema).parquet(path)

    def within(rows: DataFrame, of: DataFrame) -> DataFrame:
        # One value for each partition of the table.
        return rows.where(F.col(partition).isin([r[0] for r in of.select(partition).distinct().collect()]))

    added, rows = materialize_counted(new.join(within(stored, new).select(*keys), keys, "left_anti"), "added-rows")
    if rows:
        whole = materialize(within(stored, added).unionByName(added), "rewritten-partitions")
        write_counted(whole, path, partition_by=[partition], only_partitions=True)
    return rows


def late_arrivals(orders: DataFrame) -> DataFrame:
    """Orders received after others with later purchase times, and how far back a load must look to catch them.

    ``orders`` has ``order_id``, ``order_purchase_timestamp`` and ``received_at``.  An order is late if one
    purchased strictly later was received strictly earlier.
    """
    bought, received = "order_purchase_timestamp", "received_at"
    orders = materialize(orders, "received-orders")
    overtaken = materialize(extreme_beyond(orders, bought, received, "overtaken_at"), "overtaken-at")
    newest = materialize(extreme_beyond(orders, received, bought, "newest_purchase_before", later=False), "newest-before")
    late = orders.join(overtaken, bought).where(F.col("overtaken_at") < F.col(received)).join(newest, received)
    return late.select(
        "order_id", bought, received, "overtaken_at", days_between("overtaken_at", received).alias("days_late"),
        "newest_purchase_before", days_between(bought, "newest_purchase_before").alias("lookback_days"),
    )
