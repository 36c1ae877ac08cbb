"""Relations between jobs that must hold on any tables, checked on the odd tables."""

from pyspark.sql import functions as F

from cairn.operators import integrity as I
from cairn.plans import integrity, profiling, staging
from cairn.sources.tables import read_raw
from cairn.tables import FEEDS, ORDER_ITEMS, PRODUCTS


def test_unmatched_minus_orphans_is_null_keys(spark, odd):
    items, products = read_raw(spark, odd, ORDER_ITEMS), read_raw(spark, odd, PRODUCTS)
    unmatched = integrity.items_without_product(spark, odd).collect()[0].unmatched
    with_key = I.orphan_count(items, products, "product_id").collect()[0].orphans
    assert unmatched - with_key == items.where(F.col("product_id").isNull()).count()


def test_nulls_by_status_sum_to_table_nulls(spark, odd):
    by_status = profiling.order_timestamp_nulls_by_status(spark, odd).agg(
        F.sum("total_rows"), F.sum("null_purchase_timestamp"), F.sum("null_order_approved_at")
    ).collect()[0]
    overview = profiling.orders_overview(spark, odd).collect()[0]
    assert tuple(by_status) == (overview.total_rows, overview.null_purchase, overview.null_approved)


def test_stage_layer_balances(spark, odd):
    for r in staging.stage_layer(spark, odd).collect():
        assert r.raw_rows == r.accepted_rows + r.rejected_rows
    raw_rows = {f.staged_name: read_raw(spark, odd, f).count() for f in FEEDS}
    assert {r.table_name: r.raw_rows for r in staging.stage_layer(spark, odd).collect()} == raw_rows


def test_orders_without_items_agrees_with_stream(spark, odd):
    from cairn.plans import streams

    batch = {r.order_status: r.orders for r in integrity.orders_without_items_by_status(spark, odd).collect()}
    stream = {r.order_status: r.orders for r in streams.stream_orders_without_items(spark, odd).collect()}
    assert batch == stream
