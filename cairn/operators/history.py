"""Dimension rows that hold for a period: how a person's address changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.operators.joins import materialize_counted
from cairn.operators.ranking import latest_in_group, number_rows, previous_in_group

ADDRESS = ["customer_zip_code_prefix", "customer_city", "customer_state"]


def customer_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per person and period at one address, from the addresses of the accounts they bought with.

    A person's purchases are ordered by time, account and order.  A period begins where the address
    differs from that of the purchase before; NULLs are equal.  It ends when the next one begins.

    Purchases are range-partitioned by person and time, so those of one person may lie in several
    tasks.  All are numbered, and so are the first ones of periods: versions and numbers of orders
    are then differences of these numbers, and no person is gathered.
    """
    person, at = "customer_unique_id", "order_purchase_timestamp"
    order = [person, at, "customer_id", "order_id"]
    bought = orders.select("order_id", "customer_id", at).join(customers.select("customer_id", person, *ADDRESS), "customer_id")
    bought = bought.select(*order, F.struct(*ADDRESS).alias("address"))
    # A struct is NULL only where there is no purchase before.
    numbered = previous_in_group(bought, person, order[1:], ["address"], number="purchase")
    numbered, purchases = materialize_counted(numbered, "numbered-purchases")
    starts = numbered.where(~F.col("address").eqNullSafe(F.col("previous_address"))).select(person, at, "address", "purchase")
    starts = number_rows(starts, ["purchase"], "period")
    # Persons grow with the sales, so they are never sent whole to each task.
    persons = starts.groupBy(person).agg(F.min("period").alias("first_period")).hint("merge")
    # The purchases of a period end where the next one begins, be it another person's.
    following = starts.select(
        (F.col("period") - 1).alias("period"), F.col(person).alias("_next_person"), F.col(at).alias("_next_at"), F.col("purchase").alias("_next_purchase")
    )
    same = F.col("_next_person") == F.col(person)
    found = starts.join(following, "period", "left").join(persons, person)
    return found.select(
        person,
        (F.col("period") - F.col("first_period") + 1).cast("int").alias("version"),
        *[F.col(f"address.{c}").alias(c) for c in ADDRESS],
        F.col(at).alias("valid_from"),
        F.when(same, F.col("_next_at")).alias("valid_to"),
        F.coalesce(~same, F.lit(True)).alias("is_current"),
        (F.coalesce("_next_purchase", F.lit(purchases + 1)) - F.col("purchase")).alias("orders"),
    )


def sales_by_address(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Sales per state that the buyer lived in at the time and state they live in now.

    A version of the address is valid from its start to that of the next; of versions that start at
    the same time the last one is.  Sales are summed per order first.  Orders and versions are then put
    in one order, so a person with very many versions can span several tasks.  ``fact`` must hold
    ``order_purchase_timestamp`` as well.
    """
    person, money = "customer_unique_id", ["price", "freight_value"]
    sums = [F.sum(c).cast("decimal(20,2)").alias(c) for c in money]
    sold = fact.groupBy("order_id", person, F.col("order_purchase_timestamp").alias("at")).agg(F.count(F.lit(1)).alias("items"), *sums)
    versions = history.select(person, F.col("valid_from").alias("at"), "version", F.struct("customer_state").alias("address"))
    # At the same time, versions come before orders.
    sold = sold.withColumns({"version": F.lit(None).cast("int"), "is_order": F.lit(1)})
    both = sold.unionByName(versions.withColumn("is_order", F.lit(0)), allowMissingColumns=True)
    placed = latest_in_group(both, person, ["at", "is_order", "version", "order_id"], "address").where("is_order = 1")
    current = history.where("is_current").select(person, F.col("customer_state").alias("current_state"))
    by = ["state_at_purchase", "current_state"]
    joined = placed.withColumn("state_at_purchase", F.col("address.customer_state")).join(current, person)
    per_person = joined.groupBy(*by, person).agg(F.sum("items").alias("items"), F.count(F.lit(1)).alias("orders"), *sums)
    return per_person.groupBy(*by).agg(
        F.sum("items").alias("items"), F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("customers"),
        F.sum("price").cast("decimal(20,2)").alias("total_price"), F.sum("freight_value").cast("decimal(20,2)").alias("total_freight"),
    )
