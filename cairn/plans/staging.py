"""Staging jobs: stage each feed with quarantine, stage the whole layer, and count rule breaks.

``stage_<table>`` writes the staged table and its quarantine table and returns the staged rows;
``quarantine_<table>`` runs the same staging and returns the quarantined rows.  The violation
counters evaluate single rules over the raw tables without writing anything, one scan per table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.parsing import fails_to_parse, parse_as
from cairn.operators.joins import repeated_keys
from cairn.operators.staging import RULES, flag_rows, stage_table, write_staged
from cairn.plans.sql_text import flagged_sql, key_sql, parse_sql
from cairn.session import new_run_dir, run_side_by_side, run_timestamp
from cairn.sources.tables import read_raw, table_path
from cairn.tables import CATEGORY_TRANSLATION, CUSTOMERS, FEEDS, ORDER_ITEMS, ORDERS, PRODUCTS, Feed


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stage_feeds(
    spark: SparkSession,
    data_dir: str,
    feeds: tuple[Feed, ...] = FEEDS,
    warehouse_dir: str | None = None,
    on_error: str = "quarantine",
    loaded_at: datetime | None = None,
) -> tuple[str, list[tuple[int, int]]]:
    """Stage several feeds with one ``loaded_at``; returns the warehouse root and row counts.

    Staged tables go to ``<root>/stg/<name>`` and rejected rows to ``<root>/quarantine/<name>``.
    In ``fail`` mode nothing is written if any feed has rejected rows.
    """
    root = warehouse_dir or new_run_dir(spark, "stage")
    at = run_timestamp(loaded_at)
    tables = run_side_by_side([lambda f=f: stage_table(read_raw(spark, data_dir, f), f, at) for f in feeds])
    counts = write_staged(
        tables,
        [table_path(root, "stg", f.staged_name) for f in feeds],
        [table_path(root, "quarantine", f.staged_name) for f in feeds],
        on_error,
    )
    return root, counts


def _stage_one(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    warehouse_dir: str | None,
    on_error: str,
    loaded_at: datetime | None,
    layer: str,
) -> DataFrame:
    root, _ = stage_feeds(spark, data_dir, (feed,), warehouse_dir, on_error, loaded_at)
    return spark.read.parquet(table_path(root, layer, feed.staged_name))


def stage_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    on_error: str = "quarantine",
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Staged orders: typed timestamps, unique order_id, required ids, status and purchase time."""
    return _stage_one(spark, data_dir, ORDERS, warehouse_dir, on_error, loaded_at, "stg")


def stage_customers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    on_error: str = "quarantine",
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Staged per-order accounts: unique customer_id, widths checked, text kept exactly."""
    return _stage_one(spark, data_dir, CUSTOMERS, warehouse_dir, on_error, loaded_at, "stg")


def stage_order_items(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    on_error: str = "quarantine",
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Staged items: typed, unique (order_id, item number), price > 0 and freight >= 0."""
    return _stage_one(spark, data_dir, ORDER_ITEMS, warehouse_dir, on_error, loaded_at, "stg")


def stage_products(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    on_error: str = "quarantine",
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Staged products: misspelt columns renamed, measures typed, unique product_id."""
    return _stage_one(spark, data_dir, PRODUCTS, warehouse_dir, on_error, loaded_at, "stg")


def stage_category_translation(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    on_error: str = "quarantine",
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Staged translations: a category spelt twice has no accepted translation."""
    return _stage_one(spark, data_dir, CATEGORY_TRANSLATION, warehouse_dir, on_error, loaded_at, "stg")


def quarantine_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, loaded_at: datetime | None = None
) -> DataFrame:
    """Raw order rows that staging rejects, with their text and the rules they break."""
    return _stage_one(spark, data_dir, ORDERS, warehouse_dir, "quarantine", loaded_at, "quarantine")


def quarantine_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, loaded_at: datetime | None = None
) -> DataFrame:
    """Raw account rows that staging rejects, with their text and the rules they break."""
    return _stage_one(spark, data_dir, CUSTOMERS, warehouse_dir, "quarantine", loaded_at, "quarantine")


def quarantine_order_items(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, loaded_at: datetime | None = None
) -> DataFrame:
    """Raw item rows that staging rejects, with their text and the rules they break."""
    return _stage_one(spark, data_dir, ORDER_ITEMS, warehouse_dir, "quarantine", loaded_at, "quarantine")


def quarantine_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, loaded_at: datetime | None = None
) -> DataFrame:
    """Raw product rows that staging rejects, with their text and the rules they break."""
    return _stage_one(spark, data_dir, PRODUCTS, warehouse_dir, "quarantine", loaded_at, "quarantine")


def quarantine_category_translation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, loaded_at: datetime | None = None
) -> DataFrame:
    """Raw translation rows that staging rejects, with their text and the rules they break."""
    return _stage_one(spark, data_dir, CATEGORY_TRANSLATION, warehouse_dir, "quarantine", loaded_at, "quarantine")


def stage_layer(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    on_error: str = "quarantine",
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Stage all five feeds in one run; rows per table: raw, accepted and set aside."""
    _, counts = stage_feeds(spark, data_dir, FEEDS, warehouse_dir, on_error, loaded_at)
    rows = [(f.staged_name, a + r, a, r) for f, (a, r) in zip(FEEDS, counts)]
    return spark.createDataFrame(rows, "table_name string, raw_rows bigint, accepted_rows bigint, rejected_rows bigint")


def quarantine_summary_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows rejected per staged table and rule; a row breaking three rules counts under each."""
    flagged_feeds = run_side_by_side([lambda f=f: flag_rows(read_raw(spark, data_dir, f), f) for f in FEEDS])
    parts = []
    for feed, flagged in zip(FEEDS, flagged_feeds):
        parts.append(
            flagged.select(F.explode(RULES).alias("rule"))
            .groupBy("rule")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(feed.staged_name).alias("table_name"), "rule", "rows")
        )
    return _union_all(parts)


def _per_column_counts(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    named: list[tuple[str, Column]],
    extra: Column | None = None,
) -> DataFrame:
    """One scan of a feed computing ``sum(condition)`` per column, unpivoted to one row per column."""
    raw = read_raw(spark, data_dir, feed)
    wide = raw.agg(*[F.count_if(cond).alias(name) for name, cond in named])
    long = wide.unpivot([], [n for n, _ in named], "column_name", "violations")
    cols = [F.lit(feed.raw_name).alias("table_name"), "column_name"]
    if extra is not None:
        cols.append(extra)
    return long.select(*cols, F.col("violations").cast("bigint").alias("violations"))


def cast_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present values that fail to parse as the staged type, per typed raw column."""
    parts = []
    for feed in (ORDERS, ORDER_ITEMS, PRODUCTS):
        named = [(c.name, fails_to_parse(c.name, c.kind)) for c in feed.columns if c.typed]
        parts.append(_per_column_counts(spark, data_dir, feed, named))
    return _union_all(parts)


def width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values longer than the staged width (Unicode code points), per width-limited raw column."""
    parts = []
    for feed in FEEDS:
        limited = [c for c in feed.columns if c.width is not None]
        named = [(c.name, F.length(c.name) > c.width) for c in limited]
        limit = F.element_at(
            F.create_map(*[x for c in limited for x in (F.lit(c.name), F.lit(c.width))]), F.col("column_name")
        ).alias("width_limit")
        parts.append(_per_column_counts(spark, data_dir, feed, named, limit))
    return _union_all(parts).select("table_name", "column_name", "width_limit", "violations")


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in each raw column that the staged tables declare NOT NULL."""
    parts = []
    for feed in FEEDS:
        named = [(c.name, F.col(c.name).isNull()) for c in feed.columns if c.required]
        parts.append(_per_column_counts(spark, data_dir, feed, named))
    return _union_all(parts)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table: distinct typed keys held by two or more rows, and the rows holding them."""
    parts = []
    for feed in FEEDS:
        raw = read_raw(spark, data_dir, feed)
        keyed = raw.select(*[(parse_as(k, feed.column(k).kind) if feed.column(k).typed else F.col(k)).alias(k) for k in feed.key])
        dup = repeated_keys(keyed, list(feed.key))
        parts.append(
            dup.agg(
                F.count(F.lit(1)).alias("repeated_keys"),
                F.coalesce(F.sum("key_rows"), F.lit(0)).cast("bigint").alias("rows_with_repeated_key"),
            ).select(F.lit(feed.raw_name).alias("table_name"), "repeated_keys", "rows_with_repeated_key")
        )
    return _union_all(parts)


def item_check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items breaking ``price > 0`` or ``freight_value >= 0``; unparseable or NULL values pass."""
    raw = read_raw(spark, data_dir, ORDER_ITEMS)
    price, freight = parse_as("price", "decimal"), parse_as("freight_value", "decimal")
    return raw.agg(
        F.count_if(price <= 0).alias("price_not_positive"),
        F.count_if(freight < 0).alias("freight_negative"),
    )


# --- statements of the same results in portable SQL ----------------------------------------


def _quarantine_sql(feed: Feed) -> str:
    return f"SELECT * FROM ({flagged_sql(feed)}) WHERE len(rules) > 0"


QUARANTINE_ORDERS_SQL = _quarantine_sql(ORDERS)
QUARANTINE_CUSTOMERS_SQL = _quarantine_sql(CUSTOMERS)
QUARANTINE_ORDER_ITEMS_SQL = _quarantine_sql(ORDER_ITEMS)
QUARANTINE_PRODUCTS_SQL = _quarantine_sql(PRODUCTS)
QUARANTINE_CATEGORY_TRANSLATION_SQL = _quarantine_sql(CATEGORY_TRANSLATION)

STAGE_LAYER_SQL = " UNION ALL ".join(
    f"SELECT '{f.staged_name}' AS table_name, count(*) AS raw_rows, "
    f"count(*) FILTER (WHERE len(rules) = 0) AS accepted_rows, "
    f"count(*) FILTER (WHERE len(rules) > 0) AS rejected_rows FROM ({flagged_sql(f)})"
    for f in FEEDS
)

QUARANTINE_SUMMARY_BY_RULE_SQL = " UNION ALL ".join(
    f"SELECT '{f.staged_name}' AS table_name, rule, count(*) AS rows "
    f"FROM (SELECT unnest(rules) AS rule FROM ({flagged_sql(f)})) GROUP BY rule"
    for f in FEEDS
)

CAST_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{f.raw_name}' AS table_name, '{c.name}' AS column_name, "
    f"count(*) FILTER (WHERE {c.name} IS NOT NULL AND {parse_sql(c.name, c.kind)} IS NULL) AS violations "
    f"FROM {f.raw_name}"
    for f in (ORDERS, ORDER_ITEMS, PRODUCTS)
    for c in f.columns
    if c.typed
)

WIDTH_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{f.raw_name}' AS table_name, '{c.name}' AS column_name, {c.width} AS width_limit, "
    f"count(*) FILTER (WHERE length({c.name}) > {c.width}) AS violations FROM {f.raw_name}"
    for f in FEEDS
    for c in f.columns
    if c.width is not None
)

NOT_NULL_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{f.raw_name}' AS table_name, '{c.name}' AS column_name, "
    f"count(*) FILTER (WHERE {c.name} IS NULL) AS violations FROM {f.raw_name}"
    for f in FEEDS
    for c in f.columns
    if c.required
)


def _pk_sql(feed: Feed) -> str:
    keys = key_sql(feed)
    aliases = [f"k{i}" for i in range(len(keys))]
    present = " AND ".join(f"{a} IS NOT NULL" for a in aliases)
    return (
        f"SELECT '{feed.raw_name}' AS table_name, count(*) AS repeated_keys, "
        f"CAST(coalesce(sum(n), 0) AS BIGINT) AS rows_with_repeated_key FROM ("
        f"SELECT {', '.join(aliases)}, count(*) AS n FROM "
        f"(SELECT {', '.join(f'{k} AS {a}' for k, a in zip(keys, aliases))} FROM {feed.raw_name}) "
        f"WHERE {present} GROUP BY ALL HAVING count(*) > 1)"
    )


PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(_pk_sql(f) for f in FEEDS)

ITEM_CHECK_VIOLATIONS_SQL = (
    f"SELECT count(*) FILTER (WHERE {parse_sql('price', 'decimal')} <= 0) AS price_not_positive, "
    f"count(*) FILTER (WHERE {parse_sql('freight_value', 'decimal')} < 0) AS freight_negative "
    f"FROM raw_order_items"
)
