"""Every job that has a DuckDB oracle returns exactly the oracle's rows,
on the sf0.01 extracts and on the small copy with NULLs, copies and repeated keys."""

import os

import pytest

from lucro.jobs import checks, loads, maintenance, orders, sales, streams, supply
from lucro.plans import orders_sql as osql
from lucro.plans import quality_sql as qsql
from lucro.plans import sales_sql as ssql
from lucro.plans import supply_sql as psql
from tests.oracle import assert_same_rows

CASES = [
    (sales.unify_sales_mart, ssql.UNIFY_SALES_MART_SQL),
    (sales.unify_sales_mart_stub, ssql.UNIFY_SALES_MART_STUB_SQL),
    (loads.unify_sales_mart, ssql.UNIFY_SALES_MART_SQL),
    (loads.unify_sales_mart_stub, ssql.UNIFY_SALES_MART_STUB_SQL),
    (sales.sales_extract_job, ssql.SALES_EXTRACT_SQL),
    (sales.category_profitability, ssql.CATEGORY_PROFITABILITY_SQL),
    (sales.brand_effectiveness, ssql.BRAND_EFFECTIVENESS_SQL),
    (sales.country_margin, ssql.COUNTRY_MARGIN_SQL),
    (sales.logistics_efficiency, ssql.LOGISTICS_EFFICIENCY_SQL),
    (sales.brand_vs_cost, ssql.BRAND_VS_COST_SQL),
    (sales.country_cost_breakdown, ssql.COUNTRY_COST_BREAKDOWN_SQL),
    (sales.monthly_margin_by_country, ssql.MONTHLY_MARGIN_BY_COUNTRY_SQL),
    (sales.currency_exposure, ssql.CURRENCY_EXPOSURE_SQL),
    (sales.margin_by_order_status, ssql.MARGIN_BY_ORDER_STATUS_SQL),
    (sales.customer_cohort_margin, ssql.CUSTOMER_COHORT_MARGIN_SQL),
    (sales.returns_margin_impact, ssql.RETURNS_MARGIN_IMPACT_SQL),
    (orders.order_cost_pivot, osql.ORDER_COST_PIVOT_SQL),
    (orders.order_cost_rows, osql.ORDER_COST_ROWS_SQL),
    (orders.order_courier_cost, osql.ORDER_COURIER_COST_SQL),
    (orders.shipping_cost_recovery, osql.SHIPPING_COST_RECOVERY_SQL),
    (orders.courier_cost_comparison, osql.COURIER_COST_COMPARISON_SQL),
    (orders.header_cost_prorate, osql.HEADER_COST_PRORATE_SQL),
    (orders.order_totals_recompute, osql.ORDER_TOTALS_RECOMPUTE_SQL),
    (orders.line_header_reconcile, osql.LINE_HEADER_RECONCILE_SQL),
    (orders.orders_without_lines, osql.ORDERS_WITHOUT_LINES_SQL),
    (orders.customer_latest_order, osql.CUSTOMER_LATEST_ORDER_SQL),
    (orders.order_code_period_check, osql.ORDER_CODE_PERIOD_CHECK_SQL),
    (orders.late_loaded_orders, osql.LATE_LOADED_ORDERS_SQL),
    (orders.mart_key_duplicates, osql.MART_KEY_DUPLICATES_SQL),
    (orders.site_resolution, osql.SITE_RESOLUTION_SQL),
    (orders.listing_dedupe, osql.LISTING_DEDUPE_SQL),
    (supply.fx_period_cleanup, psql.FX_PERIOD_CLEANUP_SQL),
    (supply.current_fx_rates, psql.CURRENT_FX_RATES_SQL),
    (supply.fx_rate_moves, psql.FX_RATE_MOVES_SQL),
    (supply.order_fx_asof, psql.ORDER_FX_ASOF_SQL),
    (supply.fx_coverage_gaps, psql.FX_COVERAGE_GAPS_SQL),
    (supply.import_current_fx, psql.IMPORT_CURRENT_FX_SQL),
    (supply.product_unit_cost, psql.PRODUCT_UNIT_COST_SQL),
    (supply.listing_product_context, psql.LISTING_PRODUCT_CONTEXT_SQL),
    (supply.category_usage_recode, psql.CATEGORY_USAGE_RECODE_SQL),
    (supply.import_line_valuation, psql.IMPORT_LINE_VALUATION_SQL),
    (supply.import_charge_amounts, psql.IMPORT_CHARGE_AMOUNTS_SQL),
    (supply.supplier_spend, psql.SUPPLIER_SPEND_SQL),
    (supply.supplier_cost_drift, psql.SUPPLIER_COST_DRIFT_SQL),
    (supply.import_lead_time, psql.IMPORT_LEAD_TIME_SQL),
    (supply.customs_code_matrix, psql.CUSTOMS_CODE_MATRIX_SQL),
    (supply.assign_customs_code, psql.ASSIGN_CUSTOMS_CODE_SQL),
    (supply.stock_balance, psql.STOCK_BALANCE_SQL),
    (supply.stock_by_product, psql.STOCK_BY_PRODUCT_SQL),
    (supply.lot_expiry_watch, psql.LOT_EXPIRY_WATCH_SQL),
    (supply.movement_type_recode, psql.MOVEMENT_TYPE_RECODE_SQL),
    (supply.movements_with_known_lot, psql.MOVEMENTS_WITH_KNOWN_LOT_SQL),
    (supply.resolve_lot_ids, psql.RESOLVE_LOT_IDS_SQL),
    (supply.product_sales_vs_stock, psql.PRODUCT_SALES_VS_STOCK_SQL),
    (supply.stock_days_of_cover, psql.STOCK_DAYS_OF_COVER_SQL),
    (checks.check_unique, qsql.CHECK_UNIQUE_SQL),
    (checks.check_foreign_keys, qsql.CHECK_FOREIGN_KEYS_SQL),
    (checks.check_rules, qsql.CHECK_RULES_SQL),
    (checks.check_not_null, qsql.CHECK_NOT_NULL_SQL),
    (checks.check_widths, qsql.CHECK_WIDTHS_SQL),
    (checks.site_config_json_check, qsql.SITE_CONFIG_JSON_CHECK_SQL),
    (checks.load_row_counts, qsql.LOAD_ROW_COUNTS_SQL),
    (maintenance.assign_surrogate_keys, qsql.ASSIGN_SURROGATE_KEYS_SQL),
    (maintenance.product_attributes_to_rows, qsql.PRODUCT_ATTRIBUTES_TO_ROWS_SQL),
    (maintenance.product_code_generation, qsql.PRODUCT_CODE_GENERATION_SQL),
    (maintenance.append_with_defaults, qsql.APPEND_WITH_DEFAULTS_SQL),
    (streams.daily_sales_stream, psql.DAILY_SALES_STREAM_SQL),
]

IDS = [f"{c[0].__module__.rsplit('.', 1)[-1]}.{c[0].__name__}" for c in CASES]


@pytest.mark.parametrize("job,query", CASES, ids=IDS)
def test_sf001(spark, sf_mid, job, query):
    assert_same_rows(job(spark, sf_mid), sf_mid, query)


@pytest.mark.parametrize("job,query", CASES, ids=IDS)
def test_odd_rows(spark, data_root, job, query):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows copy next to the scale folders")
    assert_same_rows(job(spark, odd), odd, query)
