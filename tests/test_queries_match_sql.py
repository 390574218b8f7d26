"""Every job whose result is fully determined by its input equals the
reference SQL run by DuckDB over the same tables: on a clean sample and on
the sample with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from helpers import assert_same_rows

from orderlake.operators import accounts, admission, baskets, costs, cube, kpis, maintenance, quality
from orderlake.operators import reservations, segments, staging, trends
from orderlake.plans import jobs, pipeline
from orderlake.streaming import order_streams

CASES = {
    "refund_report": (jobs.refund_report, quality.REFUND_REPORT_SQL),
    "cost_sold_lines": (jobs.cost_sold_lines, costs.COST_SOLD_LINES_SQL),
    "pricing_report": (jobs.pricing_report, costs.PRICING_REPORT_SQL),
    "record_cost_changes": (jobs.record_cost_changes, costs.COST_CHANGES_SQL),
    "products_bought_together": (jobs.products_bought_together, baskets.BOUGHT_TOGETHER_SQL),
    "revenue_cube": (jobs.revenue_cube, cube.REVENUE_CUBE_SQL),
    "customer_segments": (jobs.customer_segments, segments.CUSTOMER_SEGMENTS_SQL),
    "load_valid_shop": (jobs.load_valid_shop, admission.LOAD_VALID_SHOP_SQL),
    "merge_customer_accounts": (jobs.merge_customer_accounts, accounts.MERGE_ACCOUNTS_SQL),
    "sales_trends": (jobs.sales_trends, trends.SALES_TRENDS_SQL),
    "reserve_stock": (jobs.reserve_stock, reservations.RESERVE_STOCK_SQL),
    "stg_customers": (jobs.stg_customers, staging.STG_CUSTOMERS_SQL),
    "stg_products": (jobs.stg_products, staging.STG_PRODUCTS_SQL),
    "stg_product_variants": (jobs.stg_product_variants, staging.STG_PRODUCT_VARIANTS_SQL),
    "stg_orders": (jobs.stg_orders, staging.STG_ORDERS_SQL),
    "stg_order_items": (jobs.stg_order_items, staging.STG_ORDER_ITEMS_SQL),
    "check_not_null": (jobs.check_not_null, quality.CHECK_NOT_NULL_SQL),
    "check_unique": (jobs.check_unique, quality.CHECK_UNIQUE_SQL),
    "check_positive": (jobs.check_positive, quality.CHECK_POSITIVE_SQL),
    "check_range": (jobs.check_range, quality.CHECK_RANGE_SQL),
    "check_accepted_values": (jobs.check_accepted_values, quality.CHECK_ACCEPTED_VALUES_SQL),
    "check_email_format": (jobs.check_email_format, quality.CHECK_EMAIL_FORMAT_SQL),
    "check_primary_keys": (jobs.check_primary_keys, quality.CHECK_PRIMARY_KEYS_SQL),
    "check_foreign_keys": (jobs.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    "duplicate_line_report": (jobs.duplicate_line_report, quality.DUPLICATE_LINE_REPORT_SQL),
    "check_variant_sizes": (jobs.check_variant_sizes, quality.CHECK_VARIANT_SIZES_SQL),
    "invalid_sizes_by_category": (jobs.invalid_sizes_by_category, quality.INVALID_SIZES_BY_CATEGORY_SQL),
    "load_summary": (jobs.load_summary, quality.LOAD_SUMMARY_SQL),
    "staging_contract_report": (jobs.staging_contract_report, quality.STAGING_CONTRACT_REPORT_SQL),
    "quality_gate": (jobs.quality_gate, quality.QUALITY_GATE_SQL),
    "check_totals_match_items": (jobs.check_totals_match_items, quality.CHECK_TOTALS_MATCH_ITEMS_SQL),
    "check_cancelled_zero_total": (jobs.check_cancelled_zero_total, quality.CHECK_CANCELLED_ZERO_TOTAL_SQL),
    "average_order_value": (jobs.average_order_value, kpis.AVERAGE_ORDER_VALUE_SQL),
    "units_per_order": (jobs.units_per_order, kpis.UNITS_PER_ORDER_SQL),
    "repeat_purchase_rate": (jobs.repeat_purchase_rate, kpis.REPEAT_PURCHASE_RATE_SQL),
    "customer_lifetime_value": (jobs.customer_lifetime_value, kpis.CUSTOMER_LIFETIME_VALUE_SQL),
    "profitability_over_time": (jobs.profitability_over_time, kpis.PROFITABILITY_OVER_TIME_SQL),
    "late_orders_by_day": (jobs.late_orders_by_day, kpis.LATE_ORDERS_BY_DAY_SQL),
    "revenue_by_country": (jobs.revenue_by_country, kpis.REVENUE_BY_COUNTRY_SQL),
    "cancel_rate_by_day": (jobs.cancel_rate_by_day, kpis.CANCEL_RATE_BY_DAY_SQL),
    "stock_value_by_category": (jobs.stock_value_by_category, kpis.STOCK_VALUE_BY_CATEGORY_SQL),
    "customer_cohorts": (jobs.customer_cohorts, kpis.CUSTOMER_COHORTS_SQL),
    "orphan_lines_report": (jobs.orphan_lines_report, quality.ORPHAN_LINES_REPORT_SQL),
    "upsert_customers": (jobs.upsert_customers, maintenance.UPSERT_CUSTOMERS_SQL),
    "upsert_products": (jobs.upsert_products, maintenance.UPSERT_PRODUCTS_SQL),
    "upsert_variants": (jobs.upsert_variants, maintenance.UPSERT_VARIANTS_SQL),
    "delete_window_orders": (jobs.delete_window_orders, maintenance.DELETE_WINDOW_ORDERS_SQL),
    "delete_window_items": (jobs.delete_window_items, maintenance.DELETE_WINDOW_ITEMS_SQL),
    "backfill_order_totals": (jobs.backfill_order_totals, maintenance.BACKFILL_ORDER_TOTALS_SQL),
    "reload_window_orders": (jobs.reload_window_orders, maintenance.RELOAD_WINDOW_ORDERS_SQL),
    "reload_window_items": (jobs.reload_window_items, maintenance.RELOAD_WINDOW_ITEMS_SQL),
    "cascade_delete_products": (jobs.cascade_delete_products, maintenance.CASCADE_DELETE_PRODUCTS_SQL),
    "append_reload_orders": (jobs.append_reload_orders, maintenance.APPEND_RELOAD_ORDERS_SQL),
    "assign_reload_order_ids": (jobs.assign_reload_order_ids, maintenance.ASSIGN_RELOAD_ORDER_IDS_SQL),
    "derive_line_totals": (jobs.derive_line_totals, maintenance.DERIVE_LINE_TOTALS_SQL),
    "conform_variant_updates": (jobs.conform_variant_updates, maintenance.CONFORM_VARIANT_UPDATES_SQL),
    "orders_in_interval": (jobs.orders_in_interval, maintenance.ORDERS_IN_INTERVAL_SQL),
    "incremental_ingest_orders": (jobs.incremental_ingest_orders, maintenance.INCREMENTAL_INGEST_ORDERS_SQL),
    "ingest_customers": (jobs.ingest_customers, "SELECT * FROM customers"),
    "ingest_products": (jobs.ingest_products, "SELECT * FROM products"),
    "ingest_product_variants": (jobs.ingest_product_variants, "SELECT * FROM product_variants"),
    "ingest_orders": (jobs.ingest_orders, "SELECT * FROM shop_orders"),
    "ingest_order_items": (jobs.ingest_order_items, "SELECT * FROM order_items"),
    "build_raw_layer": (jobs.build_raw_layer, pipeline.BUILD_RAW_LAYER_SQL),
    "build_staging_layer": (jobs.build_staging_layer, pipeline.BUILD_STAGING_LAYER_SQL),
    "refresh_source_data": (jobs.refresh_source_data, pipeline.REFRESH_SOURCE_DATA_SQL),
    "stream_ingest_order_items": (order_streams.stream_ingest_order_items, order_streams.STREAM_INGEST_ORDER_ITEMS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_clean_sample(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_sample(spark, odd, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), sql, odd)
