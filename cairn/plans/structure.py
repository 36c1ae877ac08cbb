"""Jobs that find references and keys in the nine raw tables, which declare neither."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.operators import structure as S
from cairn.session import run_side_by_side
from cairn.sources.tables import read_raw
from cairn.tables import FEEDS, ORDER_ARRIVALS, ORDER_PAYMENTS, ORDER_REVIEWS, SELLERS

ALL_FEEDS = (*FEEDS, ORDER_ARRIVALS, SELLERS, ORDER_PAYMENTS, ORDER_REVIEWS)


def contained_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair of raw columns, how many values of one also occur in the other."""
    return S.contained_columns({f.raw_name: read_raw(spark, data_dir, f) for f in ALL_FEEDS})


def candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest sets of columns that identify each raw table's rows, but for 0.5% of them."""
    found = run_side_by_side([lambda f=f: S.minimal_keys(read_raw(spark, data_dir, f)) for f in ALL_FEEDS])
    rows = [(f.raw_name, ",".join(key), n, surplus) for f, (n, keys) in zip(ALL_FEEDS, found) for key, surplus in keys]
    return spark.createDataFrame(rows, "table_name string, key_columns string, rows bigint, surplus_rows bigint")
