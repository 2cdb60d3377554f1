"""Booking: listings offered on sites, list prices, couriers and order totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lucro.functions.money import dec, rounded, to_dec
from lucro.functions.text import norm
from lucro.operators.broadcast import broadcast_if_small
from lucro.operators.keys import first_per_key
from lucro.operators.ranges import range_join
from lucro.plans.orders import COST_TYPES
from lucro.plans.sales import distinct_lines

BOOKED = "booked"


def offer_listings(products: DataFrame, sites: DataFrame, listings: DataFrame) -> DataFrame:
    """One listing for every product on every site, found among the present ones or to be created.

    The result is every pair by definition; the sites are a catalogue.  A
    present listing keeps its brand and takes the product's name.
    """
    chosen = first_per_key(products.select("product_code", "product_id", "product_name"), ["product_code"], ["product_id"])
    brands = sites.select("site_id", F.col("brand_name").alias("_site_brand"))
    present = listings.where("product_code is not null").groupBy("product_code", "site_id").agg(
        F.min("listing_id").alias("existing_listing_id"), F.min_by("brand_name", "listing_id").alias("_own_brand"))
    offered = chosen.crossJoin(broadcast_if_small(brands)).join(present, ["product_code", "site_id"], "left")
    return offered.select(
        "product_code", "site_id",
        F.when(F.col("existing_listing_id").isNull(), F.col("_site_brand")).otherwise(F.col("_own_brand")).alias("brand_name"),
        F.col("product_name").alias("commercial_name"), "existing_listing_id",
        F.col("existing_listing_id").isNull().alias("created"), "product_id")


def price_order_lines(order_lines: DataFrame, sale_orders: DataFrame, price_history: DataFrame) -> DataFrame:
    """Order lines with the list price in force on the order day; NULL without one.

    Of several versions in force, the latest start counts, then the lowest id.
    """
    days = sale_orders.select("order_id", F.to_date("ordered_at").alias("_day"))
    lines = distinct_lines(order_lines, "listing_id", "quantity").join(days, "order_id")
    prices = price_history.select(F.col("listing_id").alias("_listing"), "price_id", "price", "valid_from", "valid_to")
    in_force = range_join(lines.select("order_id", "line_id", "listing_id", "_day"), prices, "_day", "valid_from", "valid_to",
                          keys={"listing_id": "_listing"})
    chosen = in_force.groupBy("order_id", "line_id").agg(
        F.max_by(F.struct("price_id", "price"), F.struct("valid_from", -F.col("price_id"))).alias("_price"))
    return lines.join(chosen, ["order_id", "line_id"], "left").select(
        "order_id", "line_id", "listing_id", "quantity", "_price.price_id", "_price.price")


def assign_courier(sale_orders: DataFrame, web_sites: DataFrame, couriers: DataFrame) -> DataFrame:
    """The active courier with the lowest id in the country of each order's site, with a waybill code.

    Orders without a site or without such a courier give no row.
    """
    active = couriers.where("active").groupBy("country_id").agg(
        F.min("courier_id").alias("courier_id"), F.min_by("courier_name", "courier_id").alias("courier_name"))
    served = web_sites.select("site_id", "country_id", "currency_code").join(active, "country_id")
    return sale_orders.select("order_id", "site_id").join(served, "site_id").select(
        "order_id", "courier_id", "courier_name", "currency_code", F.format_string("GU-%010d", "order_id").alias("waybill_code"))


def book_orders(
    sale_orders: DataFrame, priced_lines: DataFrame, order_costs: DataFrame,
    web_sites: DataFrame, countries: DataFrame, couriers: DataFrame,
) -> DataFrame:
    """Whether each order can be booked, with its totals at list prices if so.

    ``status`` names the first obstacle.  Totals are rounded once, from exact
    values; refused orders have none.
    """
    lines = priced_lines.groupBy("order_id").agg(
        F.count("*").alias("_lines"), F.count_if(F.col("quantity") <= 0).alias("_bad"),
        F.count_if(F.col("price").isNull()).alias("_unpriced"), F.sum(F.col("quantity") * F.col("price")).alias("_gross"))
    costs = order_costs.where(norm("cost_type").isin(*COST_TYPES)).groupBy("order_id").agg(F.sum("amount").alias("_costs"))
    taxes = web_sites.select("site_id", "country_id").join(countries.select("country_id", "tax_rate"), "country_id")
    chosen = assign_courier(sale_orders, web_sites, couriers).select("order_id", F.col("courier_id").alias("_courier"))
    known = (sale_orders.select("order_id", "site_id").join(taxes, "site_id", "left").join(lines, "order_id", "left")
             .join(costs, "order_id", "left").join(chosen, "order_id", "left"))
    status = (
        F.when(F.col("country_id").isNull(), "unknown_site").when(F.col("_lines").isNull(), "no_lines")
        .when(F.col("_bad") > 0, "bad_quantity").when(F.col("_unpriced") > 0, "no_price")
        .when(F.col("_courier").isNull(), "no_courier").otherwise(BOOKED))
    gross = to_dec("_gross", 28, 6)
    tax = gross * F.col("tax_rate")
    cost = F.coalesce("_costs", F.lit(0)).cast(dec(26, 4))
    totals = {"gross_total": gross, "tax_total": tax, "cost_total": cost, "net_total": gross + tax + cost}
    booked = F.col("status") == BOOKED
    return known.withColumn("status", status).select(
        "order_id", "status", *[F.when(booked, rounded(value, 4, 26)).alias(name) for name, value in totals.items()],
        F.when(booked, F.col("_courier")).alias("courier_id"))
