"""Referential audits: rows whose key finds no partner in another table.

All audits are anti joins.  Spark does not turn ``LEFT JOIN ... WHERE right.key IS NULL`` into an
anti join by itself, so they are written as ``left_anti`` joins, which never multiply rows.  A
skewed key on the probing side (a hot product) is split by adaptive execution's skew-join
handling; the partner side is reduced to its distinct keys before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(df: DataFrame, key: str) -> DataFrame:
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def missing_lookup_values(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL values of ``key`` that equal no value of the lookup's ``key``."""
    return _keys(df, key).join(_keys(lookup, key), key, "left_anti")


def orphans(child: DataFrame, parent: DataFrame, key: str, count_null_keys: bool = False) -> DataFrame:
    """Child rows whose key matches no parent key; NULL keys count only if ``count_null_keys``."""
    probe = child if count_null_keys else child.where(F.col(key).isNotNull())
    return probe.join(_keys(parent, key), key, "left_anti")


def orphan_count(child: DataFrame, parent: DataFrame, key: str, alias: str = "orphans") -> DataFrame:
    """One row: child rows with a non-NULL key that matches no parent; NULL keys are ignored."""
    return orphans(child.select(key), parent, key).agg(F.count(F.lit(1)).alias(alias))


def unmatched_count(child: DataFrame, parent: DataFrame, key: str, alias: str = "unmatched") -> DataFrame:
    """One row: child rows matching no parent, counting NULL keys as unmatched."""
    return orphans(child.select(key), parent, key, count_null_keys=True).agg(F.count(F.lit(1)).alias(alias))


def childless_by_group(parent: DataFrame, child: DataFrame, key: str, by: str, alias: str) -> DataFrame:
    """Per group of ``by``: parent rows with a non-NULL key that no child row references."""
    return (
        orphans(parent.select(key, by), child, key)
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias(alias))
    )
