"""Structured Streaming jobs over feed files arriving in a folder.

Every job records its progress in a checkpoint folder, so a stopped job restarts where it left
off without skipping or repeating input files.  Jobs run with ``availableNow`` by default: they
process every file present, then stop; a scheduler can start them again for new files, or pass
``processing_time`` to keep them running.

* :func:`land_item_files` appends new CSV feed files to the raw items table (file sink,
  exactly-once through its commit log).
* :func:`validate_items` splits a raw item stream into typed good rows, with exact repeats
  dropped across the whole stream, and bad rows with the names of the rules they break.
* :func:`daily_item_revenue` and :func:`status_counts` keep running aggregates whose state is
  one row per day or per status; the sink is replaced with the full aggregate after each batch.
* :func:`track_orders_without_items` joins two unbounded streams with keyed state per order:
  an item may arrive long before or after its order, so no watermark could ever drop state.

All state lives in Spark's state store (JVM side); no Python runs per row or per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.parsing import parse_as
from cairn.operators.staging import RULES, accepted_rows, flag_rows, rejected_rows
from cairn.sources.csv_feeds import _CORRUPT, _schema, csv_options
from cairn.tables import ORDER_ITEMS, Feed


# State is kept in so many partitions, or one per core of a larger cluster.
STATE_PARTITIONS = 64


def _start(spark: SparkSession, writer, processing_time: str | None):
    """Start a query; its state, if any, has no more partitions than the cluster can use.

    Adaptive execution doesn't merge the partitions of a stream.  Each costs a task that shuffles rows an open
    file, and each of its state stores threads and files of their own, so many partitions exhaust an executor's
    limits.  A query keeps the settings it was started with, and a restarted one those of its checkpoint.
    """
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), max(STATE_PARTITIONS, spark.sparkContext.defaultParallelism))))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def _run(spark: SparkSession, writer, processing_time: str | None):
    """Start one query; with ``availableNow`` wait until it has processed everything present."""
    return _run_together(spark, [writer], processing_time)[0]


def _run_together(spark: SparkSession, writers: list, processing_time: str | None) -> list:
    """Start independent queries at once; with ``availableNow`` wait for all of them."""
    queries = [_start(spark, w, processing_time) for w in writers]
    if not processing_time:
        for q in queries:
            q.awaitTermination()
    return queries


def read_csv_stream(spark: SparkSession, source_dir: str, feed: Feed, file_glob: str = "*.csv") -> DataFrame:
    """New CSV feed files in ``source_dir`` as a stream of text columns bound by position."""
    df = (
        spark.readStream.options(**csv_options())
        .option("pathGlobFilter", file_glob)
        .schema(_schema(feed.column_names))
        .csv(source_dir)
    )
    malformed = F.col(_CORRUPT).isNotNull()
    fail = F.raise_error(F.concat(F.lit("malformed feed line: "), F.col(_CORRUPT))).cast("string")
    return df.select(*[F.when(malformed, fail).otherwise(F.col(c)).alias(c) for c in feed.column_names])


def read_parquet_stream(spark: SparkSession, source_dir: str, feed: Feed, file_glob: str) -> DataFrame:
    """New Parquet files of a raw feed in ``source_dir`` as a stream, with the all-text schema."""
    return spark.readStream.schema(feed.raw_schema).option("pathGlobFilter", file_glob).parquet(source_dir)


def read_table_stream(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """The raw table ``<data_dir>/<raw_name>.parquet`` as a stream, whether it is one file or a folder of part files.

    Spark streams a plain path only if it is a folder, but a pattern may match either; this one matches
    nothing but the table's name.
    """
    return spark.readStream.schema(feed.raw_schema).parquet(f"{data_dir.rstrip('/')}/{feed.raw_name}.parque[t]")


def land_item_files(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    file_glob: str = "*.csv",
    processing_time: str | None = None,
):
    """Append the rows of each new item feed file to the raw items table, exactly once."""
    stream = read_csv_stream(spark, source_dir, ORDER_ITEMS, file_glob)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    return _run(spark, writer.option("path", table_dir), processing_time)


def validate_items(
    stream: DataFrame,
    staged_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    processing_time: str | None = None,
):
    """Type and check streamed raw items with the per-row staging rules (not the key rule).

    Passing rows are written once per distinct raw row, typed; failing rows go to the quarantine
    sink with their raw text and rule names, repeats kept.  Returns both queries.
    """
    flagged = flag_rows(stream, ORDER_ITEMS, include_key=False)
    good = (
        flagged.where(F.size(RULES) == 0)
        .dropDuplicates(ORDER_ITEMS.column_names)
    )
    good = accepted_rows(good, ORDER_ITEMS)
    bad = rejected_rows(flagged, ORDER_ITEMS)
    good_writer = (
        good.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_dir}/staged")
        .option("path", staged_dir).outputMode("append")
    )
    bad_writer = (
        bad.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .option("path", quarantine_dir).outputMode("append")
    )
    good_query, bad_query = _run_together(stream.sparkSession, [good_writer, bad_writer], processing_time)
    return good_query, bad_query


def _replace_each_batch(sink_dir: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink_dir)

    return write


def daily_item_revenue(stream: DataFrame, sink_dir: str, checkpoint_dir: str, processing_time: str | None = None):
    """Items and revenue per shipping-limit day over the whole stream; late rows still count.

    Rows count when both the shipping limit and the price parse.  No watermark is set, so no row
    is ever dropped as late; the state is one row per calendar day.
    """
    typed = stream.select(
        F.to_date(parse_as("shipping_limit_date", "timestamp")).alias("day"),
        parse_as("price", "decimal").alias("price"),
    ).where(F.col("day").isNotNull() & F.col("price").isNotNull())
    agg = typed.groupBy("day").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").cast("decimal(20,2)").alias("total_price")
    )
    writer = (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_replace_each_batch(sink_dir))
    )
    return _run(stream.sparkSession, writer, processing_time)


def _complete_counts_writer(stream: DataFrame, sink_dir: str, checkpoint_dir: str):
    agg = stream.groupBy("order_status").agg(F.count(F.lit(1)).alias("occurrences"))
    return (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_replace_each_batch(sink_dir))
    )


def status_counts(stream: DataFrame, sink_dir: str, checkpoint_dir: str, processing_time: str | None = None):
    """Running count of orders per status text (NULL is a group) across restarts."""
    return _run(stream.sparkSession, _complete_counts_writer(stream, sink_dir, checkpoint_dir), processing_time)


def track_orders_without_items(
    orders: DataFrame,
    items: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    processing_time: str | None = None,
):
    """Maintain what is needed to count, per status, order rows that no item references yet.

    Two queries, both with JVM-side state only:

    * item order ids are deduplicated across the whole stream and inner-joined, stream to
      stream, with order rows; each order row is emitted once, when its first item is known,
      whichever side arrives first.  No watermark is set: an item may come long before or after
      its order, so state is kept for every key (a stream-stream left anti join cannot be
      expressed without one).  The matched rows are appended exactly once to ``matched``;
    * order rows per status are counted in ``orders_by_status`` (one state row per status).

    :func:`orders_without_items` subtracts the first from the second.  Returns both queries.
    """
    keyed = orders.where(F.col("order_id").isNotNull()).select("order_id", "order_status")
    item_keys = (
        items.where(F.col("order_id").isNotNull())
        .select(F.col("order_id").alias("_item_order_id"))
        .dropDuplicates(["_item_order_id"])
    )
    matched = keyed.join(item_keys, keyed["order_id"] == item_keys["_item_order_id"]).select("order_id", "order_status")
    matched_writer = (
        matched.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_dir}/matched")
        .option("path", f"{sink_dir}/matched")
        .outputMode("append")
    )
    totals_writer = _complete_counts_writer(
        keyed, f"{sink_dir}/orders_by_status", f"{checkpoint_dir}/orders_by_status"
    )
    matched_query, totals_query = _run_together(orders.sparkSession, [matched_writer, totals_writer], processing_time)
    return matched_query, totals_query


def orders_without_items(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Order rows without items per status: rows per status minus rows already matched to an item."""
    totals = spark.read.parquet(f"{sink_dir}/orders_by_status")
    matched = (
        spark.read.parquet(f"{sink_dir}/matched")
        .groupBy(F.col("order_status").alias("_status"))
        .agg(F.count(F.lit(1)).alias("_matched"))
    )
    joined = totals.join(matched, totals["order_status"].eqNullSafe(matched["_status"]), "left")
    return joined.select(
        "order_status", (F.col("occurrences") - F.coalesce(F.col("_matched"), F.lit(0))).alias("orders")
    ).where(F.col("orders") > 0)
