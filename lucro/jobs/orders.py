"""Runnable order-side jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lucro.plans import orders
from lucro.plans.sales import distinct_lines
from lucro.plans.sales import order_courier_cost as courier_cost
from lucro.sources.tables import Tables


def order_cost_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.order_cost_pivot(t.order_costs, t.sale_orders)


def shipping_cost_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipping charged to customers against courier cost paid, per country and order month."""
    t = Tables(spark, data_dir)
    return orders.shipping_cost_recovery(t.sale_orders, t.order_costs, t.shipments, t.web_sites, t.countries)


def courier_cost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments, cost, mean cost and share per courier, country and month."""
    t = Tables(spark, data_dir)
    return orders.courier_cost_comparison(t.shipments, t.sale_orders, t.web_sites, t.countries)


def order_cost_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.order_cost_rows(orders.order_cost_pivot(t.order_costs, t.sale_orders))


def order_courier_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return courier_cost(t.sale_orders, t.shipments)


def header_cost_prorate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.header_cost_prorate(t.sale_orders, t.order_lines)


def order_totals_recompute(spark: SparkSession, data_dir: str, tax_rate: float | str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.order_totals_recompute(t.sale_orders, t.order_lines, t.order_costs, t.web_sites, t.countries, tax_rate)


def line_header_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.line_header_reconcile(t.sale_orders, t.order_lines)


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.orders_without_lines(t.sale_orders, t.order_lines)


def customer_latest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.customer_latest_order(Tables(spark, data_dir).sale_orders)


def order_code_period_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_code_period_check(Tables(spark, data_dir).sale_orders)


def late_loaded_orders(spark: SparkSession, data_dir: str, lag_hours: int = 24) -> DataFrame:
    return orders.late_loaded_orders(Tables(spark, data_dir).sale_orders, lag_hours)


def mart_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.mart_key_duplicates(t.order_lines, t.sale_orders, t.listings)


def site_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site with its brand, country and the country's currency."""
    t = Tables(spark, data_dir)
    ctry = t.countries.select(
        "country_id", "iso_code", "country_name", F.col("currency_code").alias("_ccy")
    )
    joined = t.web_sites.join(ctry, "country_id", "inner")
    return joined.select(
        "site_id", "site_code", "brand_name", "iso_code", "country_name",
        F.col("_ccy").alias("currency_code"), F.col("currency_code").alias("site_currency"),
        (F.col("_ccy") == F.col("currency_code")).alias("currency_matches"),
    )


def listing_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One listing per (product, site): the first id is kept, the last row's values win."""
    ls = Tables(spark, data_dir).listings
    g = ls.groupBy("retail_product_id", "site_id").agg(
        F.min("listing_id").alias("kept_listing_id"),
        (F.count(F.lit(1)) - 1).alias("duplicates"),
        F.max_by(F.struct("commercial_name", "product_code", "active"), "listing_id").alias("_last"),
    )
    return g.select(
        "retail_product_id", "site_id", "kept_listing_id", F.col("duplicates").cast("long"),
        F.col("_last.commercial_name").alias("commercial_name"),
        F.col("_last.product_code").alias("product_code"),
        F.col("_last.active").alias("active"),
    )


def attach_current_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line of a known listing with the listing's open price version, NULL without one.

    Of several open versions the latest start counts, then the lowest id.
    """
    t = Tables(spark, data_dir)
    current = t.price_history.where("valid_to is null").groupBy("listing_id").agg(
        F.max_by(F.struct("price", "valid_from"), F.struct("valid_from", -F.col("price_id"))).alias("_open"))
    known = t.listings.select("listing_id").join(current, "listing_id", "left")
    return distinct_lines(t.order_lines, "listing_id", "unit_price_local").join(known, "listing_id").select(
        "line_id", "order_id", "listing_id", "unit_price_local", F.col("_open.price").alias("current_price"),
        F.col("_open.valid_from").alias("price_valid_from"),
        (F.col("unit_price_local") != F.col("_open.price")).alias("price_differs"))
