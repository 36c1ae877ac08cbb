"""Sellers, payments, reviews and baskets: what surrounds the item-grain sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.dates import date_key
from cairn.operators.joins import join_checked, materialize_counted
from cairn.operators.warehouse import calendar_between


def dim_seller(sellers: DataFrame, items: DataFrame) -> DataFrame:
    """Seller dimension: accepted feed rows, and sellers that only items mention (``in_feed`` is false).

    Items are counted per seller before the join, so a seller with a tenth of all items is one row there.
    """
    sold = items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("items"))
    known = sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state", F.lit(True).alias("in_feed"))
    return known.join(sold, "seller_id", "full").select(
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state",
        F.coalesce("in_feed", F.lit(False)).alias("in_feed"), F.coalesce("items", F.lit(0)).alias("items"),
    )


def reconcile_payments(payments: DataFrame, totals: DataFrame) -> DataFrame:
    """Per order with a payment or a value: both sums and their difference.

    ``payments`` has one row per payment, ``totals`` one per order with its ``order_value``.  Payments are summed
    per order before the join, so several payments and several items don't multiply each other.
    """
    paid = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_value").cast("decimal(20,2)").alias("paid_value")
    )
    none = F.lit(0).cast("decimal(20,2)")
    return totals.select("order_id", "order_value").join(paid, "order_id", "full").select(
        "order_id", "order_value", F.coalesce("payments", F.lit(0)).alias("payments"), "paid_value",
        (F.coalesce("paid_value", none) - F.coalesce("order_value", none)).cast("decimal(22,2)").alias("difference"),
    )


def fact_orders(orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Sales fact at order grain: every accepted order, with or without items, buyer or payments.

    Items and payments are summed per order before they are joined.
    """
    value = F.sum(F.col("price") + F.col("freight_value")).cast("decimal(21,2)").alias("order_value")
    sold = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("items"), value)
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").cast("decimal(20,2)").alias("paid_value"))
    buyers = customers.select("customer_id", "customer_unique_id", "customer_state")
    steps = {
        "purchase_date_key": "order_purchase_timestamp", "approved_date_key": "order_approved_at", "carrier_date_key": "order_delivered_carrier_date",
        "delivered_date_key": "order_delivered_customer_date", "estimated_date_key": "order_estimated_delivery_date",
    }
    return orders.join(buyers, "customer_id", "left").join(sold, "order_id", "left").join(paid, "order_id", "left").select(
        "order_id", "customer_unique_id", "customer_state", "order_status", *[date_key(c).alias(name) for name, c in steps.items()],
        F.coalesce("items", F.lit(0)).alias("items"), F.coalesce("order_value", F.lit(0)).cast("decimal(21,2)").alias("order_value"), "paid_value",
    )


def order_backlog(orders: DataFrame) -> DataFrame:
    """Per day between the first and last purchase: steps taken, orders waiting for the carrier and orders in transit.

    Each order adds one where it begins to wait or travel and takes it away where that ends.  These are summed per
    day, so only one row per day is added up in order.
    """
    bought, handed, delivered = (F.to_date(c) for c in ("order_purchase_timestamp", "order_delivered_carrier_date", "order_delivered_customer_date"))
    days = orders.select("order_status", bought.alias("bought"), handed.alias("handed"), delivered.alias("delivered"))
    left = F.least("handed", "delivered")  # of those present
    waits = ~F.coalesce(F.col("order_status").isin("canceled", "unavailable"), F.lit(False)) & (left.isNull() | (left > F.col("bought")))
    travels = F.col("delivered").isNull() | (F.col("delivered") > F.col("handed"))
    steps = [
        ("purchased", F.col("bought"), F.lit(True), 1), ("handed_over", F.col("handed"), F.lit(True), 1), ("delivered", F.col("delivered"), F.lit(True), 1),
        ("waiting", F.col("bought"), waits, 1), ("waiting", left, waits, -1),
        ("in_transit", F.col("handed"), travels, 1), ("in_transit", F.col("delivered"), travels & F.col("handed").isNotNull(), -1),
    ]
    changes = F.array(*[F.struct(F.lit(what).alias("what"), F.when(when, day).alias("day"), F.lit(by).alias("by")) for what, day, when, by in steps])
    names = ["purchased", "handed_over", "delivered", "waiting", "in_transit"]
    changed = days.select(F.inline(changes)).where("day IS NOT NULL").groupBy("day").agg(
        *[F.coalesce(F.sum(F.when(F.col("what") == n, F.col("by"))), F.lit(0)).alias(n) for n in names]
    )
    calendar = calendar_between(days.select("bought"), "bought").select(F.col("date").alias("day"), F.lit(True).alias("shown"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    every = calendar.join(changed, "day", "full").withColumns({n: F.sum(F.coalesce(n, F.lit(0))).over(so_far) for n in names[3:]})
    return every.where("shown").select("day", *[F.coalesce(n, F.lit(0)).alias(n) for n in names])


def bought_together(fact: DataFrame) -> DataFrame:
    """Pairs of products that share an order: how many orders, and how much more often than by chance (``lift``).

    Only orders with two products or more enter the join, on the order, so a product that is in a
    third of all orders is spread over tasks.  Pairs are counted on the map side first.
    """
    baskets, _ = materialize_counted(fact.select("order_id", "product_id").distinct(), "baskets")
    sizes = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("products"))
    several = join_checked(baskets, sizes.where("products > 1").select("order_id"), "order_id", "left_semi")
    pairs = several.withColumnRenamed("product_id", "product_a").join(several.withColumnRenamed("product_id", "product_b"), "order_id")
    together = pairs.where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    per_product, _ = materialize_counted(baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")), "orders-per-product")
    orders = baskets.agg(F.count_distinct("order_id").alias("all_orders"))  # one row
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        together.join(per_product.toDF("product_a", "orders_a"), "product_a")
        .join(per_product.toDF("product_b", "orders_b"), "product_b")
        .crossJoin(F.broadcast(orders))
        .select(
            "product_a", "product_b", "orders_together", "orders_a", "orders_b",
            (F.col("orders_together").cast("double") * F.col("all_orders") / by_chance).alias("lift"),
        )
    )


def sales_between(fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """Item sales from each seller state to each customer state; an unknown state is NULL.

    Rows are summed per order, seller and state before they are joined, so a seller with very many items
    weighs less, and the state of each order is counted once afterwards without expanding rows.
    """
    money = ["price", "freight_value"]
    sums = [F.sum(c).cast("decimal(20,2)").alias(c) for c in money]
    sold = fact.groupBy("order_id", "seller_id", "customer_state").agg(F.count(F.lit(1)).alias("items"), *sums)
    joined = join_checked(sold, sellers.select("seller_id", "seller_state"), "seller_id", "left")
    per_order = joined.groupBy("seller_state", "customer_state", "order_id").agg(F.sum("items").alias("items"), *sums)
    return per_order.groupBy("seller_state", "customer_state").agg(
        F.sum("items").alias("items"), F.count(F.lit(1)).alias("orders"),
        F.sum("price").cast("decimal(20,2)").alias("total_price"), F.sum("freight_value").cast("decimal(20,2)").alias("total_freight"),
    )


def scores_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Delivered orders and their review scores, per day that they came late (negative: early).

    ``reviews`` has one row per review with ``order_id`` and ``review_score``; they are summed per order first.
    """
    delivered = orders.where("order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL")
    late = F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date"))
    scored = reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("scores"))
    return delivered.select("order_id", late.alias("days_late")).join(scored, "order_id", "left").groupBy("days_late").agg(
        F.count(F.lit(1)).alias("orders"), F.count("reviews").alias("reviewed_orders"),
        F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"), (F.sum("scores") / F.sum("reviews")).alias("mean_score"),
    )
