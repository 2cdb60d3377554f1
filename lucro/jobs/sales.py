"""Runnable sales jobs: each takes a session and the folder of raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lucro.plans import reports
from lucro.plans.sales import (
    EXTRACT_COLUMNS,
    MART_COLUMNS,
    STUB_COLUMNS,
    capped_extract,
    sales_extract,
    unify_sales,
    unify_sales_stub,
)
from lucro.sources import publish
from lucro.sources.tables import Tables


def build_mart(t: Tables, header_costs: str = "repeat", keep_unrated: bool = False, fx_rates: DataFrame | None = None) -> DataFrame:
    """The unified sales fact over one folder's extracts (with helper columns)."""
    return unify_sales(
        t.order_lines, t.sale_orders, t.web_sites, t.countries, t.listings, t.shipments,
        t.fx_rates if fx_rates is None else fx_rates, t.base_products, t.import_lines,
        header_costs=header_costs, keep_unrated=keep_unrated,
    )


def read_mart(spark: SparkSession, mart_dir: str) -> DataFrame | None:
    """The published fact (with helper columns), or None when nothing is published."""
    lines = publish.read_published(spark, mart_dir)
    return None if lines is None else lines.where(F.col("has_rate").cast("boolean")).drop("has_rate", "order_month")


def sales_fact(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """The fact that reports read: the one published at ``mart_dir``, else built from the extracts."""
    if mart_dir is None:
        return build_mart(Tables(spark, data_dir))
    mart = read_mart(spark, mart_dir)
    if mart is None:
        raise FileNotFoundError(f"no sales fact is published at {mart_dir}")
    return mart


def build_extract(t: Tables) -> DataFrame:
    return sales_extract(t.order_lines, t.sale_orders, t.web_sites, t.countries, t.listings, t.shipments)


def unify_sales_mart(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """The unified sales fact as rows (:func:`lucro.jobs.loads.unify_sales_mart` publishes them)."""
    return sales_fact(spark, data_dir, mart_dir).select(*MART_COLUMNS)


def unify_sales_mart_prorated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact with each order's header tax and costs split over its lines by subtotal."""
    return build_mart(Tables(spark, data_dir), header_costs="prorate").select(*MART_COLUMNS)


def country_margin_prorated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country margin over the prorated fact: header costs counted once per order."""
    return reports.country_margin(build_mart(Tables(spark, data_dir), header_costs="prorate"))


def unify_sales_mart_stub(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return unify_sales_stub(t.order_lines, t.sale_orders, t.web_sites, t.countries, t.listings, t.shipments).select(
        *STUB_COLUMNS
    )


def sales_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_extract(Tables(spark, data_dir)).select(*EXTRACT_COLUMNS)


def capped_extract_job(spark: SparkSession, data_dir: str, n: int = 500) -> DataFrame:
    return capped_extract(build_extract(Tables(spark, data_dir)), n)


def category_profitability(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    return reports.category_profitability(sales_fact(spark, data_dir, mart_dir))


def brand_effectiveness(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    return reports.brand_effectiveness(sales_fact(spark, data_dir, mart_dir))


def country_margin(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    return reports.country_margin(sales_fact(spark, data_dir, mart_dir))


def product_buy_vs_sell(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    return reports.product_buy_vs_sell(sales_fact(spark, data_dir, mart_dir))


def logistics_efficiency(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    return reports.logistics_efficiency(sales_fact(spark, data_dir, mart_dir))


def category_drilldown(spark: SparkSession, data_dir: str, category: str = "aceites esenciales", mart_dir: str | None = None) -> DataFrame:
    return reports.category_drilldown(sales_fact(spark, data_dir, mart_dir), category)


def brand_vs_cost(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    return reports.brand_vs_cost(sales_fact(spark, data_dir, mart_dir))


def country_cost_breakdown(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    return reports.country_cost_breakdown(sales_fact(spark, data_dir, mart_dir))


def top_sites_by_margin(spark: SparkSession, data_dir: str, n: int = 20, mart_dir: str | None = None) -> DataFrame:
    return reports.top_sites_by_margin(sales_fact(spark, data_dir, mart_dir), n)


def latest_sales(spark: SparkSession, data_dir: str, n: int = 100, mart_dir: str | None = None) -> DataFrame:
    return reports.latest_sales(sales_fact(spark, data_dir, mart_dir), n)


def monthly_margin_by_country(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    return reports.monthly_margin_by_country(sales_fact(spark, data_dir, mart_dir))


def currency_exposure(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    return reports.currency_exposure(sales_fact(spark, data_dir, mart_dir))


def margin_by_order_status(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.margin_by_order_status(sales_fact(spark, data_dir, mart_dir), t.sale_orders)


def top_listings_by_revenue(spark: SparkSession, data_dir: str, k: int = 50, mart_dir: str | None = None) -> DataFrame:
    return reports.top_listings_by_revenue(sales_fact(spark, data_dir, mart_dir), k)


def margin_pct_quantiles(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    return reports.margin_pct_quantiles(sales_fact(spark, data_dir, mart_dir))


def approx_customers_per_brand(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct customers per (brand, month) with exact order counts.

    HyperLogLog++ sketches merge map-side; at ``rsd`` 0.02 an estimate is
    within 5% of the exact count with well over 95% confidence.
    """
    t = Tables(spark, data_dir)
    orders = t.sale_orders.select("site_id", "customer_id", F.trunc(F.to_date("ordered_at"), "month").alias("month"))
    sites = t.web_sites.select("site_id", "brand_name")
    g = orders.join(sites, "site_id", "inner").groupBy("brand_name", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.approx_count_distinct("customer_id", rsd).alias("customers")
    )
    return g.select("brand_name", "month", "orders", F.col("customers").cast("long")).orderBy("brand_name", "month")


def customer_cohort_margin(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Revenue and margin by customer cohort (month of first order) and order month."""
    t = Tables(spark, data_dir)
    return reports.customer_cohort_margin(sales_fact(spark, data_dir, mart_dir), t.sale_orders)


def returns_margin_impact(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Revenue and margin of cancelled and returned orders per brand and month, against the totals."""
    t = Tables(spark, data_dir)
    return reports.returns_margin_impact(sales_fact(spark, data_dir, mart_dir), t.sale_orders)
