"""Every job that has a SQL statement of its result must agree with it, on clean and odd tables."""

import datetime

import pytest

from cairn.plans import commerce, history, integrity, profiling, staging, streams, warehouse
from cairn.plans.sql_text import accepted_sql
from cairn.tables import CATEGORY_TRANSLATION, CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tests.conftest import assert_matches_sql

JOBS = [
    (staging.quarantine_orders, staging.QUARANTINE_ORDERS_SQL),
    (staging.quarantine_customers, staging.QUARANTINE_CUSTOMERS_SQL),
    (staging.quarantine_order_items, staging.QUARANTINE_ORDER_ITEMS_SQL),
    (staging.quarantine_products, staging.QUARANTINE_PRODUCTS_SQL),
    (staging.quarantine_category_translation, staging.QUARANTINE_CATEGORY_TRANSLATION_SQL),
    (staging.stage_layer, staging.STAGE_LAYER_SQL),
    (staging.quarantine_summary_by_rule, staging.QUARANTINE_SUMMARY_BY_RULE_SQL),
    (staging.cast_violations, staging.CAST_VIOLATIONS_SQL),
    (staging.width_violations, staging.WIDTH_VIOLATIONS_SQL),
    (staging.not_null_violations, staging.NOT_NULL_VIOLATIONS_SQL),
    (staging.primary_key_violations, staging.PRIMARY_KEY_VIOLATIONS_SQL),
    (staging.item_check_violations, staging.ITEM_CHECK_VIOLATIONS_SQL),
    (profiling.products_overview, profiling.PRODUCTS_OVERVIEW_SQL),
    (profiling.orders_overview, profiling.ORDERS_OVERVIEW_SQL),
    (profiling.customers_key_overview, profiling.CUSTOMERS_KEY_OVERVIEW_SQL),
    (profiling.order_items_key_overview, profiling.ORDER_ITEMS_KEY_OVERVIEW_SQL),
    (profiling.order_timestamp_nulls_by_status, profiling.ORDER_TIMESTAMP_NULLS_BY_STATUS_SQL),
    (profiling.duplicate_product_ids, profiling.DUPLICATE_PRODUCT_IDS_SQL),
    (profiling.duplicate_order_item_keys, profiling.DUPLICATE_ORDER_ITEM_KEYS_SQL),
    (profiling.persons_with_several_accounts, profiling.PERSONS_WITH_SEVERAL_ACCOUNTS_SQL),
    (profiling.cities_in_several_states, profiling.CITIES_IN_SEVERAL_STATES_SQL),
    (profiling.category_dictionary, profiling.CATEGORY_DICTIONARY_SQL),
    (profiling.order_status_frequencies, profiling.ORDER_STATUS_FREQUENCIES_SQL),
    (profiling.category_null_with_name_length, profiling.CATEGORY_NULL_WITH_NAME_LENGTH_SQL),
    (profiling.product_weight_cast_profile, profiling.PRODUCT_WEIGHT_CAST_PROFILE_SQL),
    (profiling.order_timestamp_ranges, profiling.ORDER_TIMESTAMP_RANGES_SQL),
    (profiling.item_measure_audit, profiling.ITEM_MEASURE_AUDIT_SQL),
    (profiling.raw_column_profile, profiling.RAW_COLUMN_PROFILE_SQL),
    (profiling.order_timestamp_sequence_audit, profiling.ORDER_TIMESTAMP_SEQUENCE_AUDIT_SQL),
    (profiling.repeated_key_conflicts, profiling.REPEATED_KEY_CONFLICTS_SQL),
    (profiling.format_violations, profiling.FORMAT_VIOLATIONS_SQL),
    (profiling.missing_value_patterns, profiling.MISSING_VALUE_PATTERNS_SQL),
    (integrity.untranslated_categories, integrity.UNTRANSLATED_CATEGORIES_SQL),
    (integrity.orders_without_customer, integrity.ORDERS_WITHOUT_CUSTOMER_SQL),
    (integrity.items_without_order, integrity.ITEMS_WITHOUT_ORDER_SQL),
    (integrity.items_without_product, integrity.ITEMS_WITHOUT_PRODUCT_SQL),
    (integrity.orders_without_items_by_status, integrity.ORDERS_WITHOUT_ITEMS_BY_STATUS_SQL),
    (warehouse.build_dim_customer, warehouse.BUILD_DIM_CUSTOMER_SQL),
    (warehouse.build_dim_date, warehouse.BUILD_DIM_DATE_SQL),
    (warehouse.build_dim_product, warehouse.BUILD_DIM_PRODUCT_SQL),
    (warehouse.build_dim_category, warehouse.BUILD_DIM_CATEGORY_SQL),
    (warehouse.build_fact_sales, warehouse.BUILD_FACT_SALES_SQL),
    (warehouse.reconcile_fact_sales, warehouse.RECONCILE_FACT_SALES_SQL),
    (warehouse.check_calendar_coverage, warehouse.CHECK_CALENDAR_COVERAGE_SQL),
    (warehouse.sales_by_state, warehouse.SALES_BY_STATE_SQL),
    (warehouse.sales_by_state_city, warehouse.SALES_BY_STATE_CITY_SQL),
    (warehouse.sales_by_month, warehouse.SALES_BY_MONTH_SQL),
    (warehouse.customer_cohort_retention, warehouse.CUSTOMER_COHORT_RETENTION_SQL),
    (warehouse.sales_by_category, warehouse.SALES_BY_CATEGORY_SQL),
    (warehouse.seller_sales_ranking, warehouse.SELLER_SALES_RANKING_SQL),
    (warehouse.top_products_by_category, warehouse.TOP_PRODUCTS_BY_CATEGORY_SQL),
    (warehouse.order_totals, warehouse.ORDER_TOTALS_SQL),
    (warehouse.customer_order_history, warehouse.CUSTOMER_ORDER_HISTORY_SQL),
    (warehouse.delivery_delay_by_state, warehouse.DELIVERY_DELAY_BY_STATE_SQL),
    (warehouse.orders_by_month_status, warehouse.ORDERS_BY_MONTH_STATUS_SQL),
    (warehouse.customer_address_changes, warehouse.CUSTOMER_ADDRESS_CHANGES_SQL),
    (warehouse.seller_delivery_performance, warehouse.SELLER_DELIVERY_PERFORMANCE_SQL),
    (warehouse.repeat_purchase_interval, warehouse.REPEAT_PURCHASE_INTERVAL_SQL),
    (history.refresh_fact_incrementally, history.REFRESH_FACT_INCREMENTALLY_SQL),
    (history.late_arriving_orders, history.LATE_ARRIVING_ORDERS_SQL),
    (history.build_dim_customer_history, history.BUILD_DIM_CUSTOMER_HISTORY_SQL),
    (history.sales_by_address_at_purchase, history.SALES_BY_ADDRESS_AT_PURCHASE_SQL),
    (history.stream_hourly_sales, history.STREAM_HOURLY_SALES_SQL),
    (commerce.build_fact_orders, commerce.BUILD_FACT_ORDERS_SQL),
    (commerce.daily_order_backlog, commerce.DAILY_ORDER_BACKLOG_SQL),
    (commerce.build_dim_seller, commerce.BUILD_DIM_SELLER_SQL),
    (commerce.reconcile_order_payments, commerce.RECONCILE_ORDER_PAYMENTS_SQL),
    (commerce.products_bought_together, commerce.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (commerce.sales_between_regions, commerce.SALES_BETWEEN_REGIONS_SQL),
    (commerce.review_score_by_delivery_delay, commerce.REVIEW_SCORE_BY_DELIVERY_DELAY_SQL),
    (streams.stream_validate_order_items, streams.STREAM_VALIDATE_ORDER_ITEMS_SQL),
    (streams.stream_daily_item_revenue, streams.STREAM_DAILY_ITEM_REVENUE_SQL),
    (streams.stream_order_status_counts, streams.STREAM_ORDER_STATUS_COUNTS_SQL),
    (streams.stream_orders_without_items, streams.STREAM_ORDERS_WITHOUT_ITEMS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql_on_clean_tables(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql_on_odd_tables(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


STAGE_JOBS = [
    (staging.stage_orders, ORDERS),
    (staging.stage_customers, CUSTOMERS),
    (staging.stage_order_items, ORDER_ITEMS),
    (staging.stage_products, PRODUCTS),
    (staging.stage_category_translation, CATEGORY_TRANSLATION),
]


@pytest.mark.parametrize("job,feed", STAGE_JOBS, ids=[j.__name__ for j, _ in STAGE_JOBS])
def test_staged_tables_match_sql_with_a_fixed_load_time(spark, odd, job, feed):
    at = datetime.datetime(2026, 7, 21, 12, 30, 0)
    sql = f"SELECT *, TIMESTAMP '2026-07-21 12:30:00' AS loaded_at FROM ({accepted_sql(feed)})"
    assert_matches_sql(job(spark, odd, loaded_at=at), sql, odd)
