"""Joins with sides that are computed once and written, so that Spark knows their size.

A side expected to be small (the set of repeated keys, a lookup, a calendar) is written to the
shared folder.  Spark then plans the join by the written bytes: it broadcasts the side if they are
within its threshold, and shuffles both otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import new_run_dir
from cairn.sources.tables import write_counted

def materialize_counted(df: DataFrame, label: str = "materialized") -> tuple[DataFrame, int]:
    """Write ``df`` as a table in the shared folder; return it read back, and its row count."""
    path = new_run_dir(df.sparkSession, label)
    rows = write_counted(df, path)
    return df.sparkSession.read.parquet(path), rows


def materialize(df: DataFrame, label: str = "materialized") -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back, cutting its lineage."""
    return materialize_counted(df, label)[0]


def join_checked(left: DataFrame, right: DataFrame, on: list[str] | str, how: str) -> DataFrame:
    """Join ``left`` with ``right``, which is computed and written once whatever its size."""
    return left.join(materialize(right, "join-side"), on, how)


def repeated_keys(df: DataFrame, keys: list[str], min_count: int = 2) -> DataFrame:
    """Distinct non-NULL keys held by at least ``min_count`` rows, with their row counts.

    A plain grouped count: Spark combines partial counts on the map side, so even a key held by a
    third of all rows sends one row per task through the shuffle.
    """
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return (
        df.where(present)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("key_rows"))
        .where(F.col("key_rows") >= min_count)
    )
