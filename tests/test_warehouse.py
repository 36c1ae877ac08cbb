"""Dimensions and the fact on rows built here; reconciliation on the test tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cairn.operators import warehouse as W
from cairn.plans import warehouse as jobs

T = dt.datetime


def test_dim_customer_picks_latest_purchase_account(spark):
    # Accounts, persons and addresses below are made up for the test.
    customers = spark.createDataFrame(
        [
            ("c1", "p1", "01000", "são paulo", "SP"),
            ("c2", "p1", "02000", "rio", "RJ"),
            ("c3", "p1", "03000", "belém", "PA"),
            ("c4", "p2", "04000", "x", "AA"),
            ("c5", "p2", "05000", "y", "BB"),
            ("c6", "p3", None, "z", "CC"),
        ],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string",
    )
    orders = spark.createDataFrame(
        [
            ("o1", "c1", T(2022, 1, 1)),
            ("o2", "c2", T(2022, 5, 1)),
            ("o3", "c2", T(2021, 5, 1)),
        ],
        "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz",
    )
    dim = {r.customer_unique_id: r for r in W.dim_customer(customers, orders).collect()}
    assert (dim["p1"].customer_id, dim["p1"].account_count) == ("c2", 3)
    assert (dim["p1"].first_purchase_at, dim["p1"].last_purchase_at) == (T(2021, 5, 1), T(2022, 5, 1))
    assert dim["p2"].customer_id == "c5"
    assert (dim["p3"].customer_id, dim["p3"].first_purchase_at) == ("c6", None)


def test_dim_date_has_no_gaps(spark):
    df = spark.createDataFrame([(T(2024, 2, 27, 23),), (T(2024, 3, 2),), (None,)], "ts timestamp_ntz")
    days = W.dim_date([F.col("ts")], df).orderBy("date").collect()
    assert [r.date_key for r in days] == [20240227, 20240228, 20240229, 20240301, 20240302]
    assert (days[2].year, days[2].quarter, days[2].month, days[2].day) == (2024, 1, 2, 29)


def test_product_dimension_defaults_and_translations(spark):
    products = spark.createDataFrame(
        [("p1", "cama"), ("p2", None), ("p3", "Cama"), ("p4", "nova")],
        "product_id string, product_category_name string",
    ).withColumns({c: F.lit(None).cast("smallint") for c in [
        "product_name_length", "product_description_length", "product_photos_qty",
        "product_length_cm", "product_height_cm", "product_width_cm"]}).withColumn(
        "product_weight_g", F.lit(None).cast("int"))
    lookup = spark.createDataFrame([("cama", "bed")], "product_category_name string, product_category_name_english string")
    dim = {r.product_id: (r.product_category_name, r.product_category_name_english) for r in W.dim_product(products, lookup).collect()}
    assert dim == {"p1": ("cama", "bed"), "p2": ("unknown", "unknown"), "p3": ("Cama", "Cama"), "p4": ("nova", "nova")}


def test_fact_has_one_row_per_item_and_reconciles(spark, sf001):
    fact = jobs.fact_rows(spark, sf001)
    assert fact.count() == fact.select("order_id", "order_item_id").distinct().count()
    r = jobs.reconcile_fact_sales(spark, sf001).collect()[0]
    assert r.fact_rows == fact.count()
    assert r.orders_without_items <= r.orders - r.orders_in_fact
    assert r.fact_rows <= r.items


def test_sales_by_city_sums_to_state(spark, sf001):
    by_state = {r.customer_state: (r.items, r.total_price) for r in jobs.sales_by_state(spark, sf001).collect()}
    by_city = jobs.sales_by_state_city(spark, sf001).groupBy("customer_state").agg(
        F.sum("items").alias("items"), F.sum("total_price").alias("total_price")
    )
    assert {r.customer_state: (r.items, Decimal(r.total_price)) for r in by_city.collect()} == by_state


def test_top_products_keep_at_most_three(spark, sf001):
    top = jobs.top_products_by_category(spark, sf001)
    assert top.groupBy("product_category_name_english").count().where("count > 3").count() == 0


def test_layers_register_as_views(spark, sf001, tmp_path):
    from cairn.plans.staging import stage_feeds
    from cairn.sources.tables import register_layers
    from cairn.tables import FEEDS

    root = str(tmp_path / "wh")
    stage_feeds(spark, sf001, FEEDS, root)
    views = register_layers(spark, root)
    assert {"stg_orders", "quarantine_order_items", "stg_product_category_name_translation"} <= set(views)
    counts = spark.sql(
        "SELECT (SELECT count(*) FROM stg_orders) + (SELECT count(*) FROM quarantine_orders) AS n"
    ).collect()[0].n
    assert counts == spark.read.parquet(f"{sf001}/raw_orders.parquet").count()


def test_an_empty_fact_has_its_columns_and_no_rows(spark, sf001, tmp_path):
    from cairn.operators.warehouse import FACT_COLUMNS
    from cairn.plans.warehouse import build_fact_sales
    from cairn.sources.tables import register_layers
    from cairn.tables import FEEDS

    for feed in FEEDS:
        spark.createDataFrame([], feed.raw_schema).write.parquet(f"{tmp_path}/{feed.raw_name}.parquet")
    fact = build_fact_sales(spark, str(tmp_path), f"{tmp_path}/out")
    assert fact.columns == FACT_COLUMNS and fact.count() == 0
    assert register_layers(spark, f"{tmp_path}/out") == ["fact_sales"]
    assert spark.table("fact_sales").columns == [*FACT_COLUMNS, "purchase_month"]


def test_the_fact_has_few_files_per_month(spark, sf001, tmp_path):
    from cairn.plans.warehouse import build_fact_sales

    build_fact_sales(spark, sf001, str(tmp_path))
    months = list((tmp_path / "dwh/fact_sales").glob("purchase_month=*"))
    assert months and all(len(list(m.glob("*.parquet"))) <= 2 for m in months)
