"""Profiling jobs over the raw feed tables, each with a SQL statement of its result.

These answer the questions asked before staging rules are fixed: how many rows and keys, where
values are missing, which keys repeat, which texts would fail their casts, and the ranges of
timestamps and money columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.operators import profiling as P
from cairn.plans.sql_text import parse_sql
from cairn.sources.tables import read_raw
from cairn.tables import CATEGORY_TRANSLATION, CUSTOMERS, FEEDS, ORDER_ITEMS, ORDERS, PRODUCTS

_PRODUCT_NULLS = {
    "null_category": "product_category_name",
    "null_name_len": "product_name_lenght",
    "null_desc_len": "product_description_lenght",
    "null_photos": "product_photos_qty",
    "null_weight": "product_weight_g",
    "null_length": "product_length_cm",
    "null_height": "product_height_cm",
    "null_width": "product_width_cm",
}
_ORDER_NULLS = {
    "null_customer_id": "customer_id",
    "null_order_status": "order_status",
    "null_purchase": "order_purchase_timestamp",
    "null_approved": "order_approved_at",
    "null_delivered_carrier": "order_delivered_carrier_date",
    "null_delivered_customer": "order_delivered_customer_date",
    "null_estimated_delivery": "order_estimated_delivery_date",
}
_CUSTOMER_NULLS = {
    "null_customer_zip_code_prefix": "customer_zip_code_prefix",
    "null_customer_city": "customer_city",
    "null_customer_state": "customer_state",
}
_ITEM_NULLS = {f"null_{c}": c for c in ORDER_ITEMS.column_names}
_ORDER_TIMESTAMP_NULLS = {
    "null_purchase_timestamp": "order_purchase_timestamp",
    "null_order_approved_at": "order_approved_at",
    "null_order_delivered_carrier_date": "order_delivered_carrier_date",
    "null_order_delivered_customer_date": "order_delivered_customer_date",
    "null_order_estimated_delivery_date": "order_estimated_delivery_date",
}
_ORDER_TIMESTAMP_RANGES = {
    "order_purchase_timestamp": ("max_date_purchase", "min_date_purchase"),
    "order_approved_at": ("max_order_approved", "min_order_approved"),
    "order_delivered_carrier_date": ("max_delivered_carrier_date", "min_delivered_carrier_date"),
    "order_delivered_customer_date": ("max_delivered_customer_date", "min_delivered_customer_date"),
    "order_estimated_delivery_date": ("max_estimated_delivery_date", "min_estimated_delivery_date"),
}


def products_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw products in one row: rows, distinct product keys, NULLs per column."""
    return P.table_overview(read_raw(spark, data_dir, PRODUCTS), "product_id", _PRODUCT_NULLS, "distinct_product_ids")


def orders_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orders in one row: rows, distinct order keys, NULLs per column."""
    return P.table_overview(read_raw(spark, data_dir, ORDERS), "order_id", _ORDER_NULLS, "distinct_order_ids")


def customers_key_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw accounts in one row: surplus of account and person keys, NULLs per column."""
    return P.key_surplus_overview(
        read_raw(spark, data_dir, CUSTOMERS),
        {"duplicate_customer_id": "customer_id", "customer_unique_id": "customer_unique_id"},
        _CUSTOMER_NULLS,
    )


def order_items_key_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw items in one row: rows, surplus of order keys, NULLs per column."""
    return P.key_surplus_overview(
        read_raw(spark, data_dir, ORDER_ITEMS), {"non_unique_order_id": "order_id"}, _ITEM_NULLS
    )


def order_timestamp_nulls_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw status: rows and NULLs in each of the five order timestamps."""
    return P.nulls_by_group(read_raw(spark, data_dir, ORDERS), "order_status", _ORDER_TIMESTAMP_NULLS)


def duplicate_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw product keys held by two or more rows, with their counts."""
    return P.duplicate_keys(read_raw(spark, data_dir, PRODUCTS), ["product_id"])


def duplicate_order_item_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw (order, item number) text pairs held by two or more rows, with their counts."""
    return P.duplicate_keys(read_raw(spark, data_dir, ORDER_ITEMS), ["order_id", "order_item_id"])


def persons_with_several_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons with more than one account row, most accounts first."""
    return P.key_fanout(read_raw(spark, data_dir, CUSTOMERS), "customer_unique_id", "customer_id", "accounts")


def cities_in_several_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """City texts found in more than one distinct state."""
    return P.ambiguous_values(read_raw(spark, data_dir, CUSTOMERS), "customer_city", "customer_state", "states")


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw product categories, NULL first, then by code point."""
    return P.value_dictionary(read_raw(spark, data_dir, PRODUCTS), "product_category_name")


def order_status_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw orders per status, most frequent first."""
    return P.value_frequencies(read_raw(spark, data_dir, ORDERS), "order_status")


def category_null_with_name_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw products whose category is NULL while the name length is present."""
    return P.null_mismatch(
        read_raw(spark, data_dir, PRODUCTS),
        "product_category_name",
        "product_name_lenght",
        "category_null_but_name_len_present",
    )


def product_weight_cast_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least and greatest weight that parses as an int, and present weights that do not."""
    return P.cast_profile(
        read_raw(spark, data_dir, PRODUCTS), "product_weight_g", "int", "min_weight_g", "max_weight_g", "weight_not_castable"
    )


def order_timestamp_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest parseable value of each raw order timestamp."""
    return P.timestamp_ranges(read_raw(spark, data_dir, ORDERS), _ORDER_TIMESTAMP_RANGES)


def item_measure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative and zero prices and freight, their extremes, and the shipping-limit range."""
    return P.measure_audit(read_raw(spark, data_dir, ORDER_ITEMS), ["price", "freight_value"], ["shipping_limit_date"])


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw column: rows, NULLs, distinct texts, least and greatest length; one scan per table."""
    out = None
    for feed in FEEDS:
        part = P.column_profile(read_raw(spark, data_dir, feed), feed.raw_name)
        out = part if out is None else out.unionByName(part)
    return out


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table, the rows for each combination of columns that are NULL together."""
    out = None
    for feed in FEEDS:
        part = P.missing_together(read_raw(spark, data_dir, feed), feed.column_names, feed.raw_name)
        out = part if out is None else out.unionByName(part)
    return out


# --- statements of the same results in portable SQL ----------------------------------------


def _nulls_sql(columns: dict[str, str]) -> str:
    return ", ".join(f"count(*) - count({c}) AS {alias}" for alias, c in columns.items())


PRODUCTS_OVERVIEW_SQL = (
    "SELECT count(*) AS total_rows, count(DISTINCT product_id) AS distinct_product_ids, "
    f"{_nulls_sql(_PRODUCT_NULLS)} FROM raw_products"
)
ORDERS_OVERVIEW_SQL = (
    "SELECT count(*) AS total_rows, count(DISTINCT order_id) AS distinct_order_ids, "
    f"{_nulls_sql(_ORDER_NULLS)} FROM raw_orders"
)
CUSTOMERS_KEY_OVERVIEW_SQL = (
    "SELECT count(*) AS total_rows, count(*) - count(DISTINCT customer_id) AS duplicate_customer_id, "
    "count(*) - count(DISTINCT customer_unique_id) AS customer_unique_id, "
    f"{_nulls_sql(_CUSTOMER_NULLS)} FROM raw_customers"
)
ORDER_ITEMS_KEY_OVERVIEW_SQL = (
    "SELECT count(*) AS total_rows, count(*) - count(DISTINCT order_id) AS non_unique_order_id, "
    f"{_nulls_sql(_ITEM_NULLS)} FROM raw_order_items"
)
ORDER_TIMESTAMP_NULLS_BY_STATUS_SQL = (
    f"SELECT order_status, count(*) AS total_rows, {_nulls_sql(_ORDER_TIMESTAMP_NULLS)} "
    "FROM raw_orders GROUP BY order_status"
)
DUPLICATE_PRODUCT_IDS_SQL = (
    "SELECT product_id, count(*) AS occurrences FROM raw_products GROUP BY product_id HAVING count(*) > 1"
)
DUPLICATE_ORDER_ITEM_KEYS_SQL = (
    "SELECT order_id, order_item_id, count(*) AS occurrences FROM raw_order_items "
    "GROUP BY order_id, order_item_id HAVING count(*) > 1"
)
PERSONS_WITH_SEVERAL_ACCOUNTS_SQL = (
    "SELECT customer_unique_id, count(customer_id) AS accounts FROM raw_customers "
    "GROUP BY customer_unique_id HAVING count(customer_id) > 1 "
    "ORDER BY accounts DESC, customer_unique_id ASC NULLS FIRST"
)
CITIES_IN_SEVERAL_STATES_SQL = (
    "SELECT customer_city, count(DISTINCT customer_state) AS states FROM raw_customers "
    "GROUP BY customer_city HAVING count(DISTINCT customer_state) > 1"
)
CATEGORY_DICTIONARY_SQL = (
    "SELECT DISTINCT product_category_name FROM raw_products ORDER BY product_category_name NULLS FIRST"
)
ORDER_STATUS_FREQUENCIES_SQL = (
    "SELECT order_status, count(*) AS occurrences FROM raw_orders GROUP BY order_status "
    "ORDER BY occurrences DESC, order_status ASC NULLS FIRST"
)
CATEGORY_NULL_WITH_NAME_LENGTH_SQL = (
    "SELECT count(*) AS category_null_but_name_len_present FROM raw_products "
    "WHERE product_category_name IS NULL AND product_name_lenght IS NOT NULL"
)
_WEIGHT = parse_sql("product_weight_g", "int")
PRODUCT_WEIGHT_CAST_PROFILE_SQL = (
    f"SELECT min({_WEIGHT}) AS min_weight_g, max({_WEIGHT}) AS max_weight_g, "
    f"CAST(sum(CASE WHEN product_weight_g IS NOT NULL AND {_WEIGHT} IS NULL THEN 1 ELSE 0 END) AS BIGINT) "
    "AS weight_not_castable FROM raw_products"
)
ORDER_TIMESTAMP_RANGES_SQL = "SELECT " + ", ".join(
    f"max({parse_sql(c, 'timestamp')}) AS {mx}, min({parse_sql(c, 'timestamp')}) AS {mn}"
    for c, (mx, mn) in _ORDER_TIMESTAMP_RANGES.items()
) + " FROM raw_orders"
_PRICE, _FREIGHT, _LIMIT = (
    parse_sql("price", "decimal"),
    parse_sql("freight_value", "decimal"),
    parse_sql("shipping_limit_date", "timestamp"),
)
ITEM_MEASURE_AUDIT_SQL = (
    f"SELECT CAST(sum(CASE WHEN {_PRICE} < 0 THEN 1 ELSE 0 END) AS BIGINT) AS negative_price, "
    f"CAST(sum(CASE WHEN {_FREIGHT} < 0 THEN 1 ELSE 0 END) AS BIGINT) AS negative_freight_value, "
    f"CAST(sum(CASE WHEN {_PRICE} = 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_price, "
    f"CAST(sum(CASE WHEN {_FREIGHT} = 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_freight_value, "
    f"max({_PRICE}) AS max_price, min({_PRICE}) AS min_price, "
    f"max({_FREIGHT}) AS max_freight_value, min({_FREIGHT}) AS min_freight_value, "
    f"min({_LIMIT}) AS min_shipping_limit_date, max({_LIMIT}) AS max_shipping_limit_date "
    "FROM raw_order_items"
)
RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{f.raw_name}' AS table_name, '{c}' AS column_name, count(*) AS total_rows, "
    f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count, "
    f"CAST(min(length({c})) AS INTEGER) AS min_length, CAST(max(length({c})) AS INTEGER) AS max_length "
    f"FROM {f.raw_name}"
    for f in (ORDERS, CUSTOMERS, ORDER_ITEMS, PRODUCTS, CATEGORY_TRANSLATION)
    for c in f.column_names
)


_LIFECYCLE_STEPS = [
    ("approved_before_purchase", "order_purchase_timestamp", "order_approved_at", "before"),
    ("carrier_before_approval", "order_approved_at", "order_delivered_carrier_date", "before"),
    ("delivered_before_carrier", "order_delivered_carrier_date", "order_delivered_customer_date", "before"),
    ("delivered_after_estimate", "order_estimated_delivery_date", "order_delivered_customer_date", "after"),
]


def order_timestamp_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw status: orders whose lifecycle timestamps are out of order, step by step."""
    return P.lifecycle_order_audit(read_raw(spark, data_dir, ORDERS), "order_status", _LIFECYCLE_STEPS)


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """City names within a state differing only by case, accents, composition or blanks."""
    return P.spelling_variants(
        read_raw(spark, data_dir, CUSTOMERS), "customer_state", "customer_city", "state_folded", "city_folded"
    )


ORDER_TIMESTAMP_SEQUENCE_AUDIT_SQL = (
    "SELECT order_status, count(*) AS orders, "
    + ", ".join(
        f"count(*) FILTER (WHERE {parse_sql(later, 'timestamp')} {'<' if kind == 'before' else '>'} "
        f"{parse_sql(earlier, 'timestamp')}) AS {alias}"
        for alias, earlier, later, kind in _LIFECYCLE_STEPS
    )
    + " FROM raw_orders GROUP BY order_status"
)


def repeated_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table: repeated typed keys whose rows are exact copies, and those whose rows differ.

    Exact copies are harmless re-deliveries; conflicting rows (the same order with two statuses,
    the same item with two prices) need a decision.  Staging rejects both kinds alike.
    """
    from cairn.functions.parsing import parse_as

    out = None
    for feed in FEEDS:
        raw = read_raw(spark, data_dir, feed)
        keys = {
            k: (parse_as(k, feed.column(k).kind) if feed.column(k).typed else raw[k]) for k in feed.key
        }
        part = P.key_conflicts(raw, keys, feed.raw_name)
        out = part if out is None else out.unionByName(part)
    return out


_HEX_ID = ("32 lower-case hex characters", r"^[0-9a-f]{32}\z")
# The eight order statuses the order feed documents, in lower case.
ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved")
FORMATS = {
    ORDERS: {
        "order_id": _HEX_ID,
        "customer_id": _HEX_ID,
        "order_status": ("a documented status in lower case", "^(" + "|".join(ORDER_STATUSES) + r")\z"),
    },
    CUSTOMERS: {
        "customer_id": _HEX_ID,
        "customer_unique_id": _HEX_ID,
        "customer_zip_code_prefix": ("five digits", r"^[0-9]{5}\z"),
        "customer_state": ("two upper-case letters", r"^[A-Z]{2}\z"),
    },
    ORDER_ITEMS: {"order_id": _HEX_ID, "product_id": _HEX_ID, "seller_id": _HEX_ID},
    PRODUCTS: {
        "product_id": _HEX_ID,
        "product_category_name": ("lower-case key of letters, digits and underscores", r"^[a-z0-9_]+\z"),
    },
    CATEGORY_TRANSLATION: {
        "product_category_name": ("lower-case key of letters, digits and underscores", r"^[a-z0-9_]+\z"),
    },
}


def format_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present values breaking their documented text format: ids, zip prefixes, states, statuses, categories.

    Staging checks only widths; these formats flag values that fit the width but not the feed's
    description (a state in lower case, a zip prefix without its leading zero, a padded category).
    """
    out = None
    for feed, patterns in FORMATS.items():
        part = P.format_violations(read_raw(spark, data_dir, feed), feed.raw_name, patterns)
        out = part if out is None else out.unionByName(part)
    return out


def _conflicts_sql(feed) -> str:
    keys = [parse_sql(k, feed.column(k).kind) if feed.column(k).typed else k for k in feed.key]
    aliases = [f"k{i}" for i in range(len(keys))]
    cols = ", ".join(feed.column_names)
    return (
        f"SELECT '{feed.raw_name}' AS table_name, count(*) AS repeated_keys, "
        "count(*) FILTER (WHERE d = 1) AS exact_repeat_keys, count(*) FILTER (WHERE d > 1) AS conflicting_keys, "
        "CAST(coalesce(sum(n) FILTER (WHERE d = 1), 0) AS BIGINT) AS rows_in_exact_repeats, "
        "CAST(coalesce(sum(n) FILTER (WHERE d > 1), 0) AS BIGINT) AS rows_in_conflicts FROM ("
        f"SELECT count(*) AS n, count(DISTINCT ROW({cols})) AS d FROM "
        f"(SELECT *, {', '.join(f'{k} AS {a}' for k, a in zip(keys, aliases))} FROM {feed.raw_name}) "
        f"WHERE {' AND '.join(f'{a} IS NOT NULL' for a in aliases)} GROUP BY {', '.join(aliases)} HAVING count(*) > 1)"
    )


REPEATED_KEY_CONFLICTS_SQL = " UNION ALL ".join(_conflicts_sql(f) for f in FEEDS)
FORMAT_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{feed.raw_name}' AS table_name, '{c}' AS column_name, '{name}' AS expected_format, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '{rx}')) AS violations FROM {feed.raw_name}"
    for feed, patterns in FORMATS.items()
    for c, (name, rx) in patterns.items()
)
MISSING_VALUE_PATTERNS_SQL = " UNION ALL ".join(
    f"SELECT '{f.raw_name}' AS table_name, "
    f"concat_ws(',', {', '.join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in f.column_names)}) AS missing_columns, "
    f"CAST({' + '.join(f'({c} IS NULL)::INTEGER' for c in f.column_names)} AS INTEGER) AS missing_count, "
    f'count(*) AS "rows" FROM {f.raw_name} GROUP BY ALL'
    for f in FEEDS
)
