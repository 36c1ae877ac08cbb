"""Star-schema builders over staged tables: dimensions, the item-grain sales fact, and marts.

All inputs are accepted (staged) rows.  Keys are unique in their staged tables, so the fact's
joins never multiply rows.  Per-person choices are made with aggregations of ordered structs
rather than windows, so a person with very many accounts is combined on the map side instead of
being gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.dates import date_key, key_to_date
from cairn.operators.joins import join_checked
from cairn.operators.ranking import global_rank

UNKNOWN = "unknown"
MICROS_PER_DAY = 86_400_000_000.0


def mean_days(micros: str) -> Column:
    """Mean of a microsecond duration column, in days with fractions.

    The durations are summed exactly as decimals (a 64-bit sum of microseconds overflows over
    billions of rows) and divided once, so the result does not depend on how rows are split
    across tasks.
    """
    exact = F.sum(F.col(micros).cast("decimal(38,0)"))
    return exact.cast("double") / F.count(micros) / F.lit(MICROS_PER_DAY)


def default_category(products: DataFrame, label: str | None = UNKNOWN, col: str = "product_category_name") -> DataFrame:
    """A NULL category becomes ``label``; ``label=None`` keeps NULL."""
    if label is None:
        return products
    return products.withColumn(col, F.coalesce(F.col(col), F.lit(label)))


def translate_category(products: DataFrame, lookup: DataFrame, label: str = UNKNOWN) -> DataFrame:
    """Add ``product_category_name_english``: the exactly matching translation, ``label`` for the
    default category, else the source category itself.

    ``products`` must already carry the defaulted category.  The lookup is written first, so
    that Spark broadcasts it only while it is small.
    """
    names = lookup.select("product_category_name", F.col("product_category_name_english").alias("_english"))
    joined = join_checked(products, names, "product_category_name", "left")
    english = (
        F.when(F.col("_english").isNotNull(), F.col("_english"))
        .when(F.col("product_category_name") == label, F.lit(label))
        .otherwise(F.col("product_category_name"))
    )
    return joined.withColumn("product_category_name_english", english).drop("_english")


def dim_product(products: DataFrame, translations: DataFrame, label: str = UNKNOWN) -> DataFrame:
    """Product dimension: staged products with a default category and an English category name."""
    prepared = default_category(products, label)
    out = translate_category(prepared, translations, label)
    return out.select(
        "product_id",
        "product_category_name",
        "product_category_name_english",
        "product_name_length",
        "product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def dim_customer(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customer dimension: one row per person with the address of their latest-purchase account.

    Accounts without orders come last; ties go to the greatest ``customer_id``.  The choice is
    ``max(struct(has_orders, last_purchase, customer_id, address...))`` per person, an ordinary
    aggregate with map-side combining.
    """
    per_account = orders.groupBy("customer_id").agg(
        F.min("order_purchase_timestamp").alias("_first"),
        F.max("order_purchase_timestamp").alias("_last"),
    )
    accounts = customers.join(per_account, "customer_id", "left")
    best = F.struct(
        F.col("_last").isNotNull().alias("has_orders"),
        F.col("_last").alias("last"),
        F.col("customer_id"),
        F.col("customer_zip_code_prefix"),
        F.col("customer_city"),
        F.col("customer_state"),
    )
    return (
        accounts.groupBy("customer_unique_id")
        .agg(
            F.max(best).alias("_best"),
            F.count(F.lit(1)).alias("account_count"),
            F.min("_first").alias("first_purchase_at"),
            F.max("_last").alias("last_purchase_at"),
        )
        .select(
            "customer_unique_id",
            "_best.customer_id",
            "_best.customer_zip_code_prefix",
            "_best.customer_city",
            "_best.customer_state",
            "account_count",
            "first_purchase_at",
            "last_purchase_at",
        )
    )


def calendar_between(dates: DataFrame, col: str = "date") -> DataFrame:
    """Every day from the least to the greatest non-NULL ``col``, with no gaps.

    The span is a single row; the days are generated from it, so the calendar's size is the
    number of days in the span, not the size of the input.
    """
    span = dates.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).where(F.col("lo").isNotNull())
    return span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("date"))


def dim_date(date_columns: list[Column], *frames: DataFrame) -> DataFrame:
    """Calendar dimension spanning the dates of the given columns (one column per frame)."""
    dates = None
    for c, frame in zip(date_columns, frames):
        part = frame.select(F.to_date(c).alias("date"))
        dates = part if dates is None else dates.unionByName(part)
    days = calendar_between(dates)
    return days.select(
        date_key("date").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
    )


def date_coverage(df: DataFrame, col: str, calendar: DataFrame) -> DataFrame:
    """One row: rows whose date of ``col`` lies outside the calendar, and their first and last day."""
    dated = df.select(F.to_date(col).alias("date")).where(F.col("date").isNotNull())
    outside = join_checked(dated, calendar.select("date"), "date", "left_anti")
    return outside.agg(
        F.count(F.lit(1)).alias("outside_rows"),
        F.min("date").alias("first_outside"),
        F.max("date").alias("last_outside"),
    )


FACT_COLUMNS = [
    "order_id",
    "order_item_id",
    "customer_unique_id",
    "product_id",
    "seller_id",
    "date_key",
    "order_status",
    "customer_state",
    "customer_city",
    "price",
    "freight_value",
]


def fact_sales(items: DataFrame, orders: DataFrame, customers: DataFrame, order_columns: tuple[str, ...] = ()) -> DataFrame:
    """Item-grain sales fact: accepted items whose order and ordering account are accepted.

    Orders are joined to accounts first (both order-grain), so the large item table is shuffled
    once, on ``order_id``.  ``order_columns`` are added, so that a job which needs them doesn't join the orders again.
    """
    order_side = orders.select(
        "order_id",
        "customer_id",
        "order_status",
        date_key("order_purchase_timestamp").alias("date_key"),
        *order_columns,
    ).join(
        customers.select("customer_id", "customer_unique_id", "customer_state", "customer_city"),
        "customer_id",
    )
    return items.join(order_side, "order_id").select(*FACT_COLUMNS, *order_columns)


def with_purchase_month(fact: DataFrame) -> DataFrame:
    """Add ``purchase_month`` (integer yyyymm from ``date_key``), the fact's storage partition.

    Partitioning the written fact by month lets time-bounded reads skip whole folders.
    """
    return fact.withColumn("purchase_month", (F.col("date_key") / 100).cast("int"))


def reconcile_fact(orders: DataFrame, items: DataFrame, fact: DataFrame) -> DataFrame:
    """One row accounting for what the item-grain fact leaves out.

    The figures are one-row aggregates (the fact's two in one pass); they are stacked as (metric,
    value) rows and pivoted into one row, with no join between them.
    """
    fact_figures = fact.agg(
        F.count_distinct("order_id").cast("bigint").alias("orders_in_fact"),
        F.count(F.lit(1)).cast("bigint").alias("fact_rows"),
    ).unpivot([], ["orders_in_fact", "fact_rows"], "m", "v")
    metrics = [
        orders.agg(F.count(F.lit(1)).alias("v")).select(F.lit("orders").alias("m"), "v"),
        fact_figures,
        orders.select("order_id")
        .join(items.select("order_id").distinct(), "order_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("v"))
        .select(F.lit("orders_without_items").alias("m"), "v"),
        items.agg(F.count(F.lit(1)).alias("v")).select(F.lit("items").alias("m"), "v"),
    ]
    stacked = metrics[0]
    for m in metrics[1:]:
        stacked = stacked.unionByName(m)
    names = ["orders", "orders_in_fact", "orders_without_items", "items", "fact_rows"]
    return stacked.groupBy().pivot("m", names).agg(F.first("v")).select(*[F.col(n).cast("bigint") for n in names])


def sales_summary(fact: DataFrame, by: list[str], distinct_customers: bool = False) -> DataFrame:
    """Per group: fact rows, distinct orders (and persons), exact sums of price and freight.

    Rows are summed per order and person first: an order has one buyer, so both can then be
    counted one after the other, without a copy of each row for each distinct count.
    """
    money = {"total_price": "price", "total_freight": "freight_value"}
    sums = [F.sum(c).cast("decimal(20,2)").alias(name) for name, c in money.items()]
    again = [F.sum(name).cast("decimal(20,2)").alias(name) for name in money]
    items = F.sum("items").alias("items")
    if not distinct_customers:
        return fact.groupBy(*by).agg(F.count(F.lit(1)).alias("items"), F.count_distinct("order_id").alias("orders"), *sums)
    per_order = fact.groupBy(*by, "customer_unique_id", "order_id").agg(F.count(F.lit(1)).alias("items"), *sums)
    per_person = per_order.groupBy(*by, "customer_unique_id").agg(items, F.count(F.lit(1)).alias("orders"), *again)
    return per_person.groupBy(*by).agg(items, F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("customers"), *again)


def sales_by_geography(fact: DataFrame, level: str = "state") -> DataFrame:
    """Sales per customer state (``level='state'``) or per state and city (``level='city'``).

    City names repeat across states, so cities are always grouped within their state.
    """
    by = {"state": ["customer_state"], "city": ["customer_state", "customer_city"]}[level]
    return sales_summary(fact, by)


def with_english_category(fact: DataFrame, products: DataFrame, label: str = UNKNOWN) -> DataFrame:
    """Attach ``product_category_name_english`` from the product dimension; unknown products get ``label``.

    A shuffle join on ``product_id``; hot products on the fact side are split by adaptive
    execution's skew-join handling.
    """
    names = products.select("product_id", "product_category_name_english")
    return fact.join(names, "product_id", "left").withColumn(
        "product_category_name_english", F.coalesce(F.col("product_category_name_english"), F.lit(label))
    )


def seller_ranking(fact: DataFrame) -> DataFrame:
    """Per seller: items, orders, revenue and freight, ranked by revenue (ties share a rank)."""
    summary = sales_summary(fact, ["seller_id"])
    return global_rank(summary, "total_price", "sales_rank").select(
        "seller_id", "items", "orders", "total_price", "total_freight", "sales_rank"
    )


def top_products_by_category(fact: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """Per English category, the ``n`` products with the highest revenue (ties by product_id).

    Items are summed per product before the category is joined, so a hot product sends one row per
    task through the shuffle.  Spark applies the rank limit inside each task before the next one,
    so only ``n`` rows per category and task move.
    """
    per_product = fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").cast("decimal(20,2)").alias("total_price"),
    )
    per_product = with_english_category(per_product, products)
    order = Window.partitionBy("product_category_name_english").orderBy(F.desc("total_price"), F.asc("product_id"))
    return (
        per_product.withColumn("category_rank", F.row_number().over(order))
        .where(F.col("category_rank") <= n)
        .select("product_category_name_english", "category_rank", "product_id", "items", "total_price")
    )


def order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per accepted order with accepted items: item count, goods value, freight and total."""
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("price").cast("decimal(20,2)").alias("goods_value"),
        F.sum("freight_value").cast("decimal(20,2)").alias("freight"),
    )
    return orders.select("order_id", "order_status", "order_purchase_timestamp").join(per_order, "order_id").select(
        "order_id",
        "order_status",
        "order_purchase_timestamp",
        "item_count",
        "goods_value",
        "freight",
        (F.col("goods_value") + F.col("freight")).cast("decimal(21,2)").alias("order_value"),
    )


def customer_history(fact: DataFrame) -> DataFrame:
    """Per person: orders, items, spend, first and last purchase date, and whether they came back."""
    return (
        fact.groupBy("customer_unique_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("items"),
            F.sum(F.col("price") + F.col("freight_value")).cast("decimal(21,2)").alias("total_spent"),
            F.min("date_key").alias("_first"),
            F.max("date_key").alias("_last"),
        )
        .select(
            "customer_unique_id",
            "orders",
            "items",
            "total_spent",
            key_to_date("_first").alias("first_purchase_date"),
            key_to_date("_last").alias("last_purchase_date"),
            (F.col("orders") > 1).alias("repeat_buyer"),
        )
    )


def delivery_delay(orders: DataFrame, customers: DataFrame, status: str = "delivered") -> DataFrame:
    """Per customer state: delivered orders, those later than their estimate, and mean days taken."""
    delivered = orders.where(
        (F.col("order_status") == status)
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    ).select(
        "customer_id",
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("_late"),
        F.expr("timestampdiff(MICROSECOND, order_purchase_timestamp, order_delivered_customer_date)").alias("_micros"),
    )
    joined = delivered.join(customers.select("customer_id", "customer_state"), "customer_id")
    return joined.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if("_late").alias("late_orders"),
        (F.count_if("_late") / F.count(F.lit(1))).alias("late_share"),
        mean_days("_micros").alias("mean_delivery_days"),
    )


def orders_by_month_status(orders: DataFrame) -> DataFrame:
    """Accepted orders per purchase year, month and status."""
    return orders.groupBy(
        F.year("order_purchase_timestamp").alias("year"),
        F.month("order_purchase_timestamp").alias("month"),
        "order_status",
    ).agg(F.count(F.lit(1)).alias("orders"))


def address_changes(customers: DataFrame) -> DataFrame:
    """Persons whose accounts carry more than one address (zip prefix, city, state).

    Decides between overwriting a person's address and keeping its history in the customer
    dimension.  Distinct addresses are counted per person in two aggregation steps, never by
    collecting a person's accounts.
    """
    address = ["customer_zip_code_prefix", "customer_city", "customer_state"]
    return (
        customers.groupBy("customer_unique_id", *address)
        .agg(F.count(F.lit(1)).alias("accounts"))
        .groupBy("customer_unique_id")
        .agg(F.sum("accounts").alias("accounts"), F.count(F.lit(1)).alias("addresses"), F.count_distinct("customer_state").alias("states"))
        .where(F.col("addresses") > 1)
    )


def seller_delivery(items: DataFrame, orders: DataFrame, status: str = "delivered") -> DataFrame:
    """Per seller: items, orders, items handed to the carrier after their shipping limit, and
    delivered orders with those delivered after the estimate.

    Items are first reduced per (seller, order), then per seller, so distinct orders need no
    expanded aggregation and a hot seller is combined on the map side.
    """
    joined = items.select("order_id", "seller_id", "shipping_limit_date").join(
        orders.select(
            "order_id",
            "order_status",
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        ),
        "order_id",
    )
    delivered = (
        (F.col("order_status") == status)
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    )
    per_order = joined.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")).alias("late_handover"),
        F.max(delivered).alias("delivered"),
        F.max(delivered & (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))).alias("late"),
    )
    return per_order.groupBy("seller_id").agg(
        F.sum("items").cast("bigint").alias("items"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("late_handover").cast("bigint").alias("late_handover_items"),
        F.count_if("delivered").alias("delivered_orders"),
        F.count_if("late").alias("late_orders"),
    )


def purchase_intervals(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per purchase month: orders that follow an earlier order of the same person, and the days
    since that earlier order (mean, least, greatest).

    Orders of accepted accounts are ordered per person by purchase time (then order id); the
    previous order comes from a range-partitioned lookup, so a person with very many orders is
    spread over several tasks.
    """
    from cairn.operators.ranking import previous_in_group

    personal = orders.select("order_id", "customer_id", "order_purchase_timestamp").join(
        customers.select("customer_id", "customer_unique_id"), "customer_id"
    ).select("customer_unique_id", "order_id", "order_purchase_timestamp")
    with_previous = previous_in_group(
        personal, "customer_unique_id", ["order_purchase_timestamp", "order_id"], ["order_purchase_timestamp"]
    )
    micros = F.expr("timestampdiff(MICROSECOND, previous_order_purchase_timestamp, order_purchase_timestamp)")
    repeats = with_previous.where(F.col("previous_order_purchase_timestamp").isNotNull()).select(
        F.year("order_purchase_timestamp").alias("year"),
        F.month("order_purchase_timestamp").alias("month"),
        "customer_unique_id",
        micros.alias("_micros"),
    )
    return repeats.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("repeat_orders"),
        F.count_distinct("customer_unique_id").alias("persons"),
        mean_days("_micros").alias("mean_days_since_previous"),
        (F.min("_micros") / F.lit(MICROS_PER_DAY)).alias("min_days_since_previous"),
        (F.max("_micros") / F.lit(MICROS_PER_DAY)).alias("max_days_since_previous"),
    )


def dim_category(products: DataFrame, translations: DataFrame, manual: dict[str, str]) -> DataFrame:
    """One row per category of ``products`` or ``translations``, with its English name and number of products.

    ``translation_source`` tells where the name comes from: ``feed``, ``manual`` or ``none``, where
    the category stands for itself.  Products without a category are one row whose names are NULL.
    """
    name = F.col("product_category_name")
    counts = products.groupBy("product_category_name").agg(F.count(F.lit(1)).alias("products"))
    feed = translations.select("product_category_name", F.col("product_category_name_english").alias("from_feed"))
    by_hand = F.coalesce(*[F.when(name == k, F.lit(v)) for k, v in manual.items()], F.lit(None).cast("string"))
    source = F.when(F.col("from_feed").isNotNull(), "feed").when(by_hand.isNotNull(), "manual").otherwise("none")
    return counts.join(feed, "product_category_name", "full").select(
        name,
        F.coalesce("from_feed", by_hand, name).alias("product_category_name_english"),
        source.alias("translation_source"),
        F.coalesce("products", F.lit(0)).alias("products"),
    )


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Persons by month of first purchase who buy in each later month.

    Returns ``cohort_month``, ``months_since``, ``cohort_persons``, ``active_persons`` and ``retention``.
    A person's purchases are reduced to the set of their months before the shuffle, so neither a person
    nor an account with very many orders makes a large group.
    """
    month = F.trunc(F.to_date("order_purchase_timestamp"), "month")
    persons = (
        orders.select("customer_id", month.alias("month"))
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.collect_set("month").alias("months"))
    )
    bought = persons.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.round(F.months_between("month", "cohort_month")).cast("int")
    active = bought.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_persons"))
    cohort = Window.partitionBy("cohort_month")
    return active.select(
        "cohort_month",
        "months_since",
        F.max(F.when(F.col("months_since") == 0, F.col("active_persons"))).over(cohort).alias("cohort_persons"),
        "active_persons",
    ).withColumn("retention", F.col("active_persons") / F.col("cohort_persons"))
