"""Hourly sales figures that become final, and a table of the sales that come too late for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.joins import materialize
from cairn.operators.ranking import extreme_beyond

# An hour is closed once a sale was received that was bought so long after its end.
OPEN_HOURS = 48


def follow_hourly_sales(sales: DataFrame, sink_dir: str, checkpoint_dir: str, processing_time: str | None = None):
    """Sum on-time sales per hour of purchase and keep late ones apart, from a stream of sales in order of arrival.

    ``sales`` has ``purchased_at``, ``received_at`` and ``price``.  A sale is late if one received strictly earlier was
    bought OPEN_HOURS or more after the end of its hour.  That follows from the times alone, so neither batches
    nor restarts change it.

    All that is kept between batches is the latest purchase so far: no hour has any state.  Each batch
    writes its sums, its late sales and this progress to folders of its own, and replaces them when it
    is repeated after a failure.
    """

    def add(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        newest = batch.groupBy("received_at").agg(F.max("purchased_at").alias("newest"))
        if number:
            newest = newest.unionByName(spark.read.parquet(f"{sink_dir}/progress/batch={number - 1}"))
            newest = newest.groupBy("received_at").agg(F.max("newest").alias("newest"))
        newest = materialize(newest, "newest-purchases")
        before = materialize(extreme_beyond(newest, "received_at", "newest", "newest_before", later=False), "newest-before")
        hour = F.date_trunc("hour", "purchased_at").cast("timestamp_ntz")
        closed = F.col("newest_before") >= F.col("hour") + F.make_dt_interval(hours=F.lit(OPEN_HOURS + 1))
        judged = batch.withColumn("hour", hour).join(before, "received_at", "left").withColumn("late", F.coalesce(closed, F.lit(False)))
        sums = judged.where("NOT late").groupBy("hour").agg(F.count(F.lit(1)).alias("items"), F.sum("price").cast("decimal(20,2)").alias("total_price"))
        sums.write.mode("overwrite").parquet(f"{sink_dir}/hours/batch={number}")
        late = judged.where("late").select("hour", "purchased_at", "received_at", "price")
        late.write.mode("overwrite").parquet(f"{sink_dir}/late/batch={number}")
        # Sales received at the last moment so far don't count for others of that moment: these stay apart.
        last = newest.agg(F.max("received_at").alias("last"))  # one row
        progress = newest.crossJoin(F.broadcast(last)).groupBy((F.col("received_at") == F.col("last")).alias("at_last"))
        progress = progress.agg(F.max("received_at").alias("received_at"), F.max("newest").alias("newest")).drop("at_last")
        progress.write.mode("overwrite").parquet(f"{sink_dir}/progress/batch={number}")

    writer = sales.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint_dir)
    query = (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()
    if not processing_time:
        query.awaitTermination()
    return query


def hourly_sales(spark: SparkSession, sink_dir: str) -> DataFrame:
    """One row per hour with a sale: on-time and late items and their prices."""
    kept = spark.read.parquet(f"{sink_dir}/hours").select("hour", "items", "total_price", F.lit(False).alias("late"))
    late = spark.read.parquet(f"{sink_dir}/late").select("hour", F.lit(1).alias("items"), F.col("price").alias("total_price"), F.lit(True).alias("late"))

    def total(column: str, is_late: bool, kind: str):
        return F.coalesce(F.sum(F.when(F.col("late") == is_late, F.col(column))), F.lit(0)).cast(kind)

    return kept.unionByName(late).groupBy("hour").agg(
        total("items", False, "bigint").alias("items"), total("total_price", False, "decimal(20,2)").alias("total_price"),
        total("items", True, "bigint").alias("late_items"), total("total_price", True, "decimal(20,2)").alias("late_price"),
    )
