"""Runnable jobs on full costs, cost of sales and values out of range."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lucro.jobs import sales, supply
from lucro.plans import costing
from lucro.plans.sales import price_lines
from lucro.sources.tables import Tables


def full_cost_margin(
    spark: SparkSession, data_dir: str, extra_costs: Collection[str] = costing.EXTRA_COSTS, mart_dir: str | None = None
) -> DataFrame:
    """Line margins that also bear tax, courier and import charges."""
    return costing.full_cost_margin(
        sales.sales_fact(spark, data_dir, mart_dir), supply.import_cost_allocation(spark, data_dir), extra_costs)


def fifo_cost_of_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of each sale on the buying prices of the lots it uses up, oldest first."""
    t = Tables(spark, data_dir)
    return costing.fifo_cost_of_sales(t.order_lines, t.sale_orders, t.listings, t.import_lines)


def check_decimal_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose values would not fit the sales fact's column types."""
    t = Tables(spark, data_dir)
    return costing.check_decimal_ranges(price_lines(
        t.order_lines, t.sale_orders, t.web_sites, t.countries, t.listings, t.shipments,
        t.fx_rates, t.base_products, t.import_lines, courier_digits=38))


def check_order_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose delivery address is unknown or belongs to another customer."""
    t = Tables(spark, data_dir)
    owners = t.customer_addresses.select("address_id", F.col("customer_id").alias("owner_id"))
    placed = t.sale_orders.select("order_id", "customer_id", "address_id").join(owners, "address_id", "left")
    reason = F.when(F.col("owner_id").isNull(), "unknown_address").otherwise("other_customer")
    return placed.where("owner_id is null or owner_id <> customer_id").select(
        "order_id", "customer_id", "address_id", reason.alias("reason"), "owner_id")
