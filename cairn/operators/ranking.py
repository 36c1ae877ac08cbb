"""Distributed ranking and previous-row lookups without a single-task window.

``rank() OVER (ORDER BY x DESC)`` with no partition moves every row into one task.  Here rows are
range-partitioned on the ranking value instead: equal values always land in the same partition,
so a rank computed inside each partition only needs the number of rows in all earlier
partitions as an offset.  Those per-partition counts are one row per partition, a size bounded
by the partition count, and are broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators.joins import materialize

_PART = "_range_part"


def global_rank(df: DataFrame, value: str, alias: str = "rank", descending: bool = True, partitions: int | None = None) -> DataFrame:
    """Add ``alias`` = 1 + number of rows with a strictly better ``value`` (ties share a rank).

    NULL values rank last.  ``df`` is written to the shared folder first so that both passes see
    the same rows.
    """
    df = materialize(df)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.desc_nulls_last(value) if descending else F.asc_nulls_last(value)
    ranged = df.repartitionByRange(n, order).withColumn(_PART, F.spark_partition_id())
    ranged = materialize(ranged)
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_part_rows"))
    offsets = sizes.select(
        _PART,
        (F.sum("_part_rows").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    local = F.rank().over(Window.partitionBy(_PART).orderBy(order))
    return (
        ranged.withColumn("_local_rank", local)
        .join(F.broadcast(offsets), _PART)
        .withColumn(alias, (F.col("_offset") + F.col("_local_rank")).cast("int"))
        .drop(_PART, "_local_rank", "_offset")
    )


def number_rows(df: DataFrame, order: list[str], alias: str = "number", partitions: int | None = None) -> DataFrame:
    """Add ``alias``: 1, 2, ... over all rows by ``order``, which should make rows distinct; NULLs come first.

    Rows are range-partitioned, and sorted and numbered as they are written; the row count of all earlier
    partitions is added when they are read.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.asc_nulls_first(k) for k in order]
    # The partition's number is in the upper 31 bits, that of the row in the others.
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).withColumn("_id", F.monotonically_increasing_id())
    ranged = materialize(ranged).withColumn(_PART, F.shiftright("_id", 33))
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select(_PART, F.coalesce(before, F.lit(0)).alias("_before"))
    here = F.col("_id") - F.shiftleft(_PART, 33) + 1
    return ranged.join(F.broadcast(sizes), _PART).select(*df.columns, (F.col("_before") + here).alias(alias))


def extreme_beyond(df: DataFrame, order: str, value: str, alias: str, later: bool = True, partitions: int | None = None) -> DataFrame:
    """For each distinct ``order``: the least ``value`` of all rows with a greater one, or the greatest ``value`` of those with a smaller one.

    ``later`` chooses the first.  Rows with a NULL in either column are left out, and so are orders
    that have nothing beyond them.  A running minimum over all rows would need one task; here each
    range partition has its own, and the extremes of all partitions beyond it are carried over.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    extreme, closer = (F.min, F.least) if later else (F.max, F.greatest)
    distinct = df.where(F.col(order).isNotNull() & F.col(value).isNotNull()).groupBy(order).agg(extreme(value).alias("_value"))
    ranged = materialize(materialize(distinct).repartitionByRange(n, order).withColumn(_PART, F.spark_partition_id()))
    beyond = (lambda by: F.desc(by)) if later else (lambda by: F.asc(by))
    parts = ranged.groupBy(_PART).agg(extreme("_value").alias("_of_part"))
    carried = extreme("_of_part").over(Window.orderBy(beyond(_PART)).rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(_PART, carried.alias("_carried"))
    here = extreme("_value").over(Window.partitionBy(_PART).orderBy(beyond(order)).rowsBetween(Window.unboundedPreceding, -1))
    found = ranged.withColumn("_here", here).join(F.broadcast(parts), _PART)
    # least and greatest pass over NULLs.
    return found.select(order, closer("_here", "_carried").alias(alias)).where(F.col(alias).isNotNull())


def latest_in_group(df: DataFrame, group: str, order: list[str], value: str, partitions: int | None = None) -> DataFrame:
    """Fill each NULL ``value`` with the last one before it in its group, by ``order``.

    With versions and events in one table, this finds the version valid at each event (an as-of join).  A
    group may span several range partitions: the last value of each is carried to those after it.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [group, *order]
    ranged = materialize(df.repartitionByRange(n, *[F.asc_nulls_first(k) for k in keys]).withColumn(_PART, F.spark_partition_id()))
    row = F.struct(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col(value).alias("_value"))
    parts = ranged.groupBy(_PART).agg(F.max(F.when(F.col(value).isNotNull(), row)).alias("_last"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(_PART, F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    here = Window.partitionBy(_PART, group).orderBy(*[F.asc_nulls_first(k) for k in order])
    filled = F.last(value, ignorenulls=True).over(here.rowsBetween(Window.unboundedPreceding, 0))
    carried = F.when(F.col("_before._k0").eqNullSafe(F.col(group)), F.col("_before._value"))
    found = ranged.withColumn("_here", filled).join(F.broadcast(parts), _PART)
    return found.withColumn(value, F.coalesce("_here", carried)).select(*df.columns)


def previous_in_group(
    df: DataFrame,
    group: str,
    order: list[str],
    carry: list[str],
    prefix: str = "previous_",
    partitions: int | None = None,
    number: str | None = None,
) -> DataFrame:
    """Add, for each row, the ``carry`` columns of the row before it in its group (NULL for the first).

    ``LAG(...) OVER (PARTITION BY group ORDER BY order)`` puts a whole group into one task.  Here
    rows are range-partitioned on ``(group, *order)``, so a group too large for one task is cut
    across several partitions.  Inside a partition the previous row is found with a window on
    (partition, group); the first row of a group in a partition takes the last row of the nearest
    earlier non-empty partition when that row belongs to the same group.  The table of last rows
    has one row per partition and is broadcast.  ``order`` should make rows of a group distinct.
    ``number`` names a column that numbers all rows by group and order, as ``number_rows`` does.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [group, *order]
    # Spark runs the last stage of ``df`` twice, first for the ranges; writing and reading all rows once more costs more.
    ranged = materialize(df.repartitionByRange(n, *[F.asc_nulls_first(k) for k in keys]).withColumn(_PART, F.spark_partition_id()))
    last_row = F.struct(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        *[F.col(c).alias(f"_c{j}") for j, c in enumerate(carry)],
    )
    last_rows = ranged.groupBy(_PART).agg(F.max(last_row).alias("_last"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    rows_before = F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before")
    boundary = last_rows.select(_PART, F.last("_last", ignorenulls=True).over(earlier).alias("_before"), rows_before)
    local = Window.partitionBy(_PART, group).orderBy(*[F.asc_nulls_first(k) for k in order])
    with_local = ranged.withColumn("_first_here", F.row_number().over(local) == 1).withColumns(
        {f"_lag_{c}": F.lag(c).over(local) for c in carry}
    )
    if number:
        here = F.row_number().over(Window.partitionBy(_PART).orderBy(*[F.asc_nulls_first(k) for k in keys]))
        with_local = with_local.withColumn("_number_here", here)
    joined = with_local.join(F.broadcast(boundary), _PART, "left")
    from_before = F.col("_first_here") & F.col("_before").isNotNull() & (
        F.col("_before._k0").eqNullSafe(F.col(group))
    )
    return joined.select(
        *df.columns,
        *[
            F.when(F.col("_first_here"), F.when(from_before, F.col(f"_before._c{j}")))
            .otherwise(F.col(f"_lag_{c}"))
            .alias(prefix + c)
            for j, c in enumerate(carry)
        ],
        *([(F.col("_rows_before") + F.col("_number_here")).alias(number)] if number else []),
    )
