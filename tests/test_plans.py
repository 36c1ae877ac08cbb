"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io

import pytest

from cairn.plans import approx, integrity, profiling, staging, warehouse

READ_ONLY_JOBS = [
    profiling.products_overview, profiling.orders_overview, profiling.customers_key_overview,
    profiling.order_items_key_overview, profiling.order_timestamp_nulls_by_status,
    profiling.duplicate_product_ids, profiling.duplicate_order_item_keys,
    profiling.persons_with_several_accounts, profiling.cities_in_several_states,
    profiling.category_dictionary, profiling.order_status_frequencies,
    profiling.category_null_with_name_length, profiling.product_weight_cast_profile,
    profiling.order_timestamp_ranges, profiling.item_measure_audit, profiling.raw_column_profile,
    profiling.order_timestamp_sequence_audit, profiling.repeated_key_conflicts, profiling.format_violations,
    profiling.city_spelling_variants,
    integrity.untranslated_categories, integrity.orders_without_customer, integrity.items_without_order,
    integrity.items_without_product, integrity.orders_without_items_by_status,
    staging.quarantine_summary_by_rule, staging.cast_violations, staging.width_violations,
    staging.not_null_violations, staging.primary_key_violations, staging.item_check_violations,
    warehouse.reconcile_fact_sales, warehouse.check_calendar_coverage, warehouse.sales_by_state,
    warehouse.sales_by_state_city, warehouse.sales_by_month, warehouse.sales_by_category,
    warehouse.top_products_by_category, warehouse.order_totals, warehouse.customer_order_history,
    warehouse.delivery_delay_by_state, warehouse.orders_by_month_status,
    warehouse.customer_address_changes, warehouse.seller_delivery_performance,
    approx.approx_persons_by_state, approx.approx_customers_key_overview,
    approx.approx_price_quantiles_by_category, approx.approx_top_sellers,
]
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df):
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_no_pairwise_joins_and_python_only_for_folding(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if job is not profiling.city_spelling_variants:
        assert not any(node in plan for node in PYTHON_NODES)


def test_narrow_profile_reads_one_column(spark, sf001):
    plan = plan_of(profiling.order_status_frequencies(spark, sf001))
    assert "ReadSchema: struct<order_status:string>" in plan


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan_of(warehouse.top_products_by_category(spark, sf001))


def test_customer_dimension_uses_no_window(spark, sf001):
    from cairn.operators import warehouse as W

    customers, orders = warehouse.staged_many(spark, sf001, warehouse.CUSTOMERS, warehouse.ORDERS)
    plan = plan_of(W.dim_customer(customers, orders))
    assert "Window" not in plan


@pytest.mark.parametrize("job", [warehouse.sales_by_month, warehouse.customer_address_changes])
def test_distinct_counts_do_not_copy_rows(spark, sf001, job):
    assert "Expand" not in plan_of(job(spark, sf001))


def test_numbered_rows_are_not_shuffled_again(spark):
    from cairn.operators.ranking import number_rows

    assert "row_number" not in plan_of(number_rows(spark.range(100), ["id"], partitions=3))
