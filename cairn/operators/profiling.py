"""Profiling operators over raw text tables: counts, NULLs, repeated keys, dictionaries, ranges.

Each profile is one aggregation over one scan, so many metrics share a read.  Grouped profiles
rely on Spark's partial aggregation: a hot group is combined on the map side before the shuffle.
Text compares exactly (case, blanks and Unicode composition matter) and only NULL is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.parsing import parse_as
from cairn.functions.text import fold


def _nulls(columns: dict[str, str]) -> list[Column]:
    return [(F.count(F.lit(1)) - F.count(F.col(c))).alias(alias) for alias, c in columns.items()]


def table_overview(df: DataFrame, key: str, null_columns: dict[str, str], key_alias: str) -> DataFrame:
    """One row: ``total_rows``, distinct non-NULL keys, and NULLs per column (alias -> column)."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(F.col(key)).alias(key_alias),
        *_nulls(null_columns),
    )


def key_surplus_overview(df: DataFrame, keys: dict[str, str], null_columns: dict[str, str]) -> DataFrame:
    """One row: ``total_rows``, rows minus distinct non-NULL values per key, NULLs per column.

    A NULL key counts as surplus.  Several exact distinct counts are planned by Spark as one
    expanded aggregation over the key columns only.
    """
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[(F.count(F.lit(1)) - F.count_distinct(F.col(k))).alias(alias) for alias, k in keys.items()],
        *_nulls(null_columns),
    )


def nulls_by_group(df: DataFrame, by: str, null_columns: dict[str, str]) -> DataFrame:
    """Per group (NULL is a group): ``total_rows`` and NULLs per column."""
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("total_rows"), *_nulls(null_columns))


def duplicate_keys(df: DataFrame, keys: list[str], alias: str = "occurrences") -> DataFrame:
    """Keys (text, compared exactly) held by two or more rows; NULLs group together."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias)).where(F.col(alias) > 1)


def key_fanout(df: DataFrame, parent: str, child: str, alias: str) -> DataFrame:
    """Parents with more than one non-NULL child row (rows, not distinct children), most first."""
    return (
        df.groupBy(parent)
        .agg(F.count(F.col(child)).alias(alias))
        .where(F.col(alias) > 1)
        .orderBy(F.desc(alias), F.asc_nulls_first(parent))
    )


def ambiguous_values(df: DataFrame, determinant: str, dependent: str, alias: str) -> DataFrame:
    """Determinant values mapping to more than one distinct non-NULL dependent value."""
    return (
        df.groupBy(determinant)
        .agg(F.count_distinct(F.col(dependent)).alias(alias))
        .where(F.col(alias) > 1)
    )


def value_dictionary(df: DataFrame, col: str) -> DataFrame:
    """Distinct values, NULL first, then ascending by Unicode code point."""
    return df.select(col).distinct().orderBy(F.asc_nulls_first(col))


def value_frequencies(df: DataFrame, col: str, alias: str = "occurrences") -> DataFrame:
    """Rows per value, most frequent first, ties by value with NULL first."""
    return (
        df.groupBy(col)
        .agg(F.count(F.lit(1)).alias(alias))
        .orderBy(F.desc(alias), F.asc_nulls_first(col))
    )


def null_mismatch(df: DataFrame, missing: str, present: str, alias: str) -> DataFrame:
    """One row: rows where ``missing`` is NULL and ``present`` is not, in that direction only."""
    return df.agg(F.count_if(F.col(missing).isNull() & F.col(present).isNotNull()).alias(alias))


def cast_profile(df: DataFrame, col: str, kind: str, min_alias: str, max_alias: str, fail_alias: str) -> DataFrame:
    """One row: least and greatest parsed value and present values failing to parse.

    The failure count is a ``sum``, so it is NULL on an empty table.
    """
    v = parse_as(col, kind)
    failed = F.when(F.col(col).isNotNull() & v.isNull(), 1).otherwise(0)
    return df.select(F.col(col), v.alias("_v")).agg(
        F.min("_v").alias(min_alias),
        F.max("_v").alias(max_alias),
        F.sum(failed).cast("bigint").alias(fail_alias),
    )


def timestamp_ranges(df: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """One row: greatest and least parseable timestamp per column (column -> (max alias, min alias))."""
    typed = df.select(*[parse_as(c, "timestamp").alias(c) for c in columns])
    aggs = []
    for c, (max_alias, min_alias) in columns.items():
        aggs += [F.max(c).alias(max_alias), F.min(c).alias(min_alias)]
    return typed.agg(*aggs)


def measure_audit(df: DataFrame, measures: list[str], timestamps: list[str]) -> DataFrame:
    """One row: negatives, zeros and extremes of decimal measures; range of timestamp columns.

    Tested after the decimal cast, so ``0.004`` is a zero.  Counts are sums, NULL on empty input.
    """
    typed = df.select(
        *[parse_as(m, "decimal").alias(m) for m in measures],
        *[parse_as(t, "timestamp").alias(t) for t in timestamps],
    )
    aggs = []
    for m in measures:
        aggs.append(F.sum(F.when(F.col(m) < 0, 1).otherwise(0)).cast("bigint").alias(f"negative_{m}"))
    for m in measures:
        aggs.append(F.sum(F.when(F.col(m) == 0, 1).otherwise(0)).cast("bigint").alias(f"zero_{m}"))
    for m in measures:
        aggs += [F.max(m).alias(f"max_{m}"), F.min(m).alias(f"min_{m}")]
    for t in timestamps:
        aggs += [F.min(t).alias(f"min_{t}"), F.max(t).alias(f"max_{t}")]
    return typed.agg(*aggs)


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, NULLs, distinct non-NULL texts, least and greatest length.

    The table is unpivoted to ``(column_name, value)`` and counted per distinct value with a
    map-side combine, so a single scan and one shuffle of distinct values cover every column.
    """
    cols = df.columns
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
        ).alias("cell")
    ).select("cell.column_name", "cell.value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # One zero-count row per column, so that an empty table still reports every column.
    zeros = df.sparkSession.createDataFrame([(c, None, 0) for c in cols], "column_name string, value string, n bigint")
    per_value = per_value.unionByName(zeros)
    length = F.length("value")
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
    ).select(F.lit(table_name).alias("table_name"), "column_name", "total_rows", "null_count",
             "distinct_count", "min_length", "max_length")


def lifecycle_order_audit(df: DataFrame, by: str, steps: list[tuple[str, str, str, str]]) -> DataFrame:
    """Per group: rows, and rows where a timestamp breaks the order of the lifecycle.

    ``steps`` holds ``(alias, earlier, later, kind)``: ``kind='before'`` counts ``later < earlier``
    and ``kind='after'`` counts ``later > earlier``.  Unparseable text counts as NULL, and a
    comparison with a NULL side counts nowhere.
    """
    columns = sorted({c for _, a, b, _ in steps for c in (a, b)})
    typed = df.select(F.col(by), *[parse_as(c, "timestamp").alias(c) for c in columns])
    aggs = [F.count(F.lit(1)).alias("orders")]
    for alias, earlier, later, kind in steps:
        broken = F.col(later) < F.col(earlier) if kind == "before" else F.col(later) > F.col(earlier)
        aggs.append(F.count_if(broken).alias(alias))
    return typed.groupBy(by).agg(*aggs)


def spelling_variants(df: DataFrame, group: str, name: str, group_alias: str, name_alias: str) -> DataFrame:
    """Folded (group, name) pairs reached by two or more distinct raw names, with their rows.

    Rows are first counted per distinct raw pair (map-side combine), so the Unicode folding runs
    once per distinct text pair, not once per row.
    """
    pairs = (
        df.where(F.col(group).isNotNull() & F.col(name).isNotNull())
        .groupBy(group, name)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    folded = pairs.select(
        fold(F.col(group)).alias(group_alias), fold(F.col(name)).alias(name_alias), F.col(name), "_rows"
    )
    return (
        folded.groupBy(group_alias, name_alias)
        .agg(F.count_distinct(name).alias("variants"), F.sum("_rows").cast("bigint").alias("accounts"))
        .where(F.col("variants") >= 2)
    )


def key_conflicts(df: DataFrame, keys: dict[str, Column], table_name: str) -> DataFrame:
    """One row: repeated keys whose rows are all exact copies, and those whose rows differ.

    One grouping by key counts the rows and keeps the least and greatest 128-bit digest of them,
    which are equal exactly when all rows are.  Each task combines its rows of a key first, so a
    key held by a third of all rows is a few rows in the shuffle.  Keys with a NULL part are left
    out, as for a primary key.
    """
    present = [x for c in df.columns for x in (F.col(c).isNull(), F.coalesce(F.col(c), F.lit("")))]
    digests = [F.xxhash64(F.lit(salt), *present).alias(f"_{salt}") for salt in (1, 2)]
    keyed = df.select(*[expr.alias(k) for k, expr in keys.items()], *digests).dropna(subset=list(keys))
    same = (F.min("_1") == F.max("_1")) & (F.min("_2") == F.max("_2"))
    per_key = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), same.alias("copies")).where("n > 1")
    return per_key.agg(
        F.count(F.lit(1)).alias("repeated_keys"),
        F.count_if("copies").alias("exact_repeat_keys"),
        F.count_if(~F.col("copies")).alias("conflicting_keys"),
        F.coalesce(F.sum(F.when(F.col("copies"), F.col("n"))), F.lit(0)).cast("bigint").alias("rows_in_exact_repeats"),
        F.coalesce(F.sum(F.when(~F.col("copies"), F.col("n"))), F.lit(0)).cast("bigint").alias("rows_in_conflicts"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def format_violations(df: DataFrame, table_name: str, patterns: dict[str, tuple[str, str]]) -> DataFrame:
    """Per column: present values not matching its documented format (column -> (name, regex))."""
    named = [(c, F.count_if(F.col(c).isNotNull() & ~F.col(c).rlike(rx)).alias(c)) for c, (_, rx) in patterns.items()]
    wide = df.agg(*[agg for _, agg in named])
    long = wide.unpivot([], [c for c, _ in named], "column_name", "violations")
    fmt = F.element_at(
        F.create_map(*[x for c, (name, _) in patterns.items() for x in (F.lit(c), F.lit(name))]), F.col("column_name")
    )
    return long.select(
        F.lit(table_name).alias("table_name"), "column_name", fmt.alias("expected_format"),
        F.col("violations").cast("bigint").alias("violations"),
    )


def missing_together(df: DataFrame, columns: list[str], table_name: str) -> DataFrame:
    """Rows per combination of NULL columns: ``table_name``, ``missing_columns``, ``missing_count``, ``rows``.

    ``missing_columns`` joins the names by commas in the order of ``columns``; rows that lack nothing have
    empty text.  Only NULL is missing.  A table without rows has no combination.
    """
    missing = [F.col(c).isNull() for c in columns]
    names = F.concat_ws(",", *[F.when(m, F.lit(c)) for m, c in zip(missing, columns)])
    count = sum((m.cast("int") for m in missing), F.lit(0))
    return (
        df.select(names.alias("missing_columns"), count.alias("missing_count"))
        .groupBy("missing_columns", "missing_count")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table_name).alias("table_name"), "missing_columns", "missing_count", "rows")
    )
