import pytest

from lucro.jobs import sales as jobs
from lucro.plans import sales_sql as sql
from tests.oracle import assert_same_rows

CASES = [
    (jobs.unify_sales_mart, sql.UNIFY_SALES_MART_SQL),
    (jobs.unify_sales_mart_stub, sql.UNIFY_SALES_MART_STUB_SQL),
    (jobs.sales_extract_job, sql.SALES_EXTRACT_SQL),
    (jobs.category_profitability, sql.CATEGORY_PROFITABILITY_SQL),
    (jobs.brand_effectiveness, sql.BRAND_EFFECTIVENESS_SQL),
    (jobs.country_margin, sql.COUNTRY_MARGIN_SQL),
    (jobs.logistics_efficiency, sql.LOGISTICS_EFFICIENCY_SQL),
    (jobs.category_drilldown, sql.CATEGORY_DRILLDOWN_SQL),
    (jobs.brand_vs_cost, sql.BRAND_VS_COST_SQL),
    (jobs.country_cost_breakdown, sql.COUNTRY_COST_BREAKDOWN_SQL),
    (jobs.monthly_margin_by_country, sql.MONTHLY_MARGIN_BY_COUNTRY_SQL),
    (jobs.currency_exposure, sql.CURRENCY_EXPOSURE_SQL),
    (jobs.margin_by_order_status, sql.MARGIN_BY_ORDER_STATUS_SQL),
    (jobs.unify_sales_mart_prorated, sql.UNIFY_SALES_MART_PRORATED_SQL),
    (jobs.country_margin_prorated, sql.COUNTRY_MARGIN_PRORATED_SQL),
]

ORDERED = [
    (jobs.capped_extract_job, sql.CAPPED_EXTRACT_SQL),
    (jobs.top_sites_by_margin, sql.TOP_SITES_BY_MARGIN_SQL),
    (jobs.latest_sales, sql.LATEST_SALES_SQL),
    (jobs.top_listings_by_revenue, sql.TOP_LISTINGS_BY_REVENUE_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_mid, job, query):
    assert_same_rows(job(spark, sf_mid), sf_mid, query)


@pytest.mark.parametrize("job,query", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_ordered_matches_duckdb(spark, sf_mid, job, query):
    assert_same_rows(job(spark, sf_mid), sf_mid, query, ordered=True)
