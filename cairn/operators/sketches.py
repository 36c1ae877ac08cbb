"""Approximate profiles with bounded error and bounded memory, for feeds too large for exact answers.

* distinct counts use theta sketches (``theta_sketch_agg``, Apache DataSketches): a binary sketch of
  bounded size per group and task, merged after the shuffle, instead of shuffling every distinct
  value.  A sketch that is not yet full holds every hash, so small groups are counted exactly;
* quantiles use ``percentile_approx`` (a mergeable quantile summary with rank error at most
  ``1/accuracy`` of the group's rows), returning a value of the group;
* heavy hitters are counted exactly with map-side combining and filtered by their share.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the hashes that a sketch holds; up to so many distinct values are exact.  Beyond, the
# relative standard error is about 1 / 2^(k/2): 0.4% with 2^16 (a 2% bound is five standard errors
# away), at most 0.5 MB; 0.2% with 2^18 (1% is five away), at most 2 MB.
GROUP_LG_K = 16
GLOBAL_LG_K = 18
QUANTILE_ACCURACY = 10_000


def _distinct(value: str, lg_k: int) -> Column:
    """Estimated distinct non-NULL values.  The prefix makes empty text count, which sketches ignore."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("V"), F.col(value)), lg_k))


def approx_distinct_by_group(df: DataFrame, by: str, value: str, alias: str, count_alias: str) -> DataFrame:
    """Per group (NULL is a group): exact rows and an estimate of distinct non-NULL ``value``, in one pass."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias(count_alias), _distinct(value, GROUP_LG_K).cast("bigint").alias(alias)
    )


def approx_key_surplus(df: DataFrame, keys: dict[str, str], null_columns: dict[str, str]) -> DataFrame:
    """One row: exact rows, rows minus estimated distinct non-NULL keys, exact NULLs per column."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[
            (F.count(F.lit(1)) - _distinct(k, GLOBAL_LG_K)).cast("bigint").alias(alias)
            for alias, k in keys.items()
        ],
        *[(F.count(F.lit(1)) - F.count(F.col(c))).alias(alias) for alias, c in null_columns.items()],
    )


def approx_quantiles_by_group(
    df: DataFrame, by: str, value: str, quantiles: dict[str, float], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per group: exact rows and approximate quantiles of ``value`` (alias -> fraction)."""
    qs = list(quantiles.values())
    summary = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("items"),
        F.percentile_approx(value, qs, accuracy).alias("_q"),
    )
    return summary.select(
        by, "items", *[F.col("_q")[i].alias(alias) for i, alias in enumerate(quantiles)]
    )


def heavy_hitters(df: DataFrame, col: str, share: float, alias: str = "items") -> DataFrame:
    """Values of ``col`` held by at least ``share`` of the rows where it is present, with counts.

    Counts are exact: a grouped count combined on the map side.  The row total is counted first
    (one narrow job), so the share threshold is a literal in the plan.
    """
    present = df.where(F.col(col).isNotNull()).select(col)
    threshold = math.ceil(share * present.count() - 1e-9)
    return present.groupBy(col).agg(F.count(F.lit(1)).alias(alias)).where(F.col(alias) >= threshold)
