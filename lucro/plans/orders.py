"""Order-side rules: header costs, totals, reconciliation and order checks.

Everything that works per order partitions by ``order_id`` once; windows
and joins on ``order_id`` then reuse that partitioning.  An order has a
bounded number of lines, so per-order windows stay small whatever the data
size.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lucro.functions.clock import utc_wall_clock
from lucro.functions.money import dec, ratio_pct, rounded, to_dec
from lucro.functions.text import norm
from lucro.operators.allocation import prorate
from lucro.operators.broadcast import broadcast_if_small
from lucro.plans.sales import distinct_lines, site_dimension

SHIPPING = "envío"
PERMIT = "permiso sanitario"
COST_TYPES = (SHIPPING, PERMIT)


def order_cost_pivot(order_costs: DataFrame, sale_orders: DataFrame) -> DataFrame:
    """Shipping and permit amounts per order, one column per cost type.

    Types are compared trimmed and case-insensitively; several rows of one
    type add up, other types are ignored and orders without costs get 0.
    """
    pivoted = (
        order_costs.withColumn("_type", norm("cost_type"))
        .groupBy("order_id")
        .pivot("_type", list(COST_TYPES))
        .agg(F.sum("amount"))
    )
    joined = sale_orders.select("order_id").join(pivoted, "order_id", "left")
    return joined.select(
        "order_id",
        F.coalesce(F.col(f"`{SHIPPING}`"), F.lit(0)).cast(dec(26, 4)).alias("shipping_local"),
        F.coalesce(F.col(f"`{PERMIT}`"), F.lit(0)).cast(dec(26, 4)).alias("permit_local"),
    )


def order_cost_rows(pivot: DataFrame) -> DataFrame:
    """Unpivot per-order shipping and permit columns into one row per order and type."""
    renamed = pivot.select(
        "order_id", F.col("shipping_local").alias(SHIPPING), F.col("permit_local").alias(PERMIT)
    )
    return renamed.unpivot("order_id", [SHIPPING, PERMIT], "cost_type", "amount").select(
        "order_id", "cost_type", F.col("amount").cast(dec(26, 4)).alias("amount")
    )


def header_cost_prorate(sale_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Split each order's tax and costs over its lines by subtotal.

    Shares are rounded to 4 places; the rounding remainder goes to the line
    with the largest subtotal (ties to the lowest ``line_id``) so the shares
    add up to the header exactly.  Orders whose subtotals sum to 0 are split
    equally.
    """
    lines = distinct_lines(order_lines, "subtotal_local")
    orders = sale_orders.select("order_id", "tax_total", "cost_total")
    joined = lines.join(orders, "order_id", "inner")
    shared = prorate(joined, "order_id", "subtotal_local", "line_id", {"tax_share": "tax_total", "cost_share": "cost_total"})
    return shared.select("line_id", "order_id", "tax_share", "cost_share")


def order_totals_recompute(
    sale_orders: DataFrame,
    order_lines: DataFrame,
    order_costs: DataFrame,
    web_sites: DataFrame,
    countries: DataFrame,
    tax_rate: float | str | None = None,
) -> DataFrame:
    """Recompute gross, tax, costs and net per order and compare with the header.

    gross = sum of quantity x unit price over distinct lines; tax = gross x
    rate (``tax_rate`` if given, else the site country's rate); costs = the
    order's shipping and permit rows; net = their sum.  Each is rounded to 4
    places once; ``matches_stored`` is true when all four equal the header.
    """
    lines = distinct_lines(order_lines, "quantity", "unit_price_local")
    gross = lines.groupBy("order_id").agg(
        F.sum(to_dec("quantity", 14, 2) * to_dec("unit_price_local", 16, 4)).alias("_gross")
    )
    costs = (
        order_costs.where(norm("cost_type").isin(*COST_TYPES))
        .groupBy("order_id")
        .agg(F.sum("amount").alias("_costs"))
    )
    rate_places = 4
    if tax_rate is None:
        rates = web_sites.select("site_id", "country_id").join(
            countries.select("country_id", F.col("tax_rate").alias("_rate")), "country_id", "left"
        ).select("site_id", "_rate")
        orders = sale_orders.join(rates, "site_id", "left")
    else:
        rate = Decimal(str(tax_rate))
        rate_places = max(4, -rate.as_tuple().exponent)
        if rate_places > 9:
            raise ValueError(f"tax_rate has more than 9 decimals: {tax_rate}")
        orders = sale_orders.withColumn("_rate", F.lit(str(rate)).cast(dec(rate_places + 2, rate_places)))
    joined = orders.join(gross, "order_id", "left").join(costs, "order_id", "left")
    g = F.coalesce(F.col("_gross"), F.lit(0)).cast(dec(28, 6))
    tax = g * to_dec("_rate", rate_places + 2, rate_places)
    c = F.coalesce(F.col("_costs"), F.lit(0)).cast(dec(28, 4))
    net = g + tax + c
    out = joined.select(
        "order_id",
        rounded(g, 4, 16).alias("gross_total_new"),
        rounded(tax, 4, 16).alias("tax_total_new"),
        rounded(c, 4, 16).alias("cost_total_new"),
        rounded(net, 4, 16).alias("net_total_new"),
        "gross_total", "tax_total", "cost_total", "net_total",
    )
    same = (
        F.col("gross_total_new").eqNullSafe(F.col("gross_total"))
        & F.col("tax_total_new").eqNullSafe(F.col("tax_total"))
        & F.col("cost_total_new").eqNullSafe(F.col("cost_total"))
        & F.col("net_total_new").eqNullSafe(F.col("net_total"))
    )
    return out.select(
        "order_id",
        F.col("gross_total_new").alias("gross_total"),
        F.col("tax_total_new").alias("tax_total"),
        F.col("cost_total_new").alias("cost_total"),
        F.col("net_total_new").alias("net_total"),
        same.alias("matches_stored"),
    )


def line_header_reconcile(sale_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders whose stored gross total differs from the sum of their distinct lines."""
    lines = distinct_lines(order_lines, "subtotal_local")
    sums = lines.groupBy("order_id").agg(F.sum("subtotal_local").alias("_sum"))
    joined = sale_orders.select("order_id", "gross_total").join(sums, "order_id", "left")
    total = F.coalesce(F.col("_sum"), F.lit(0)).cast(dec(26, 4))
    return joined.select(
        "order_id", "gross_total", total.alias("lines_total"),
        (F.col("gross_total") - total).cast(dec(27, 4)).alias("difference"),
    ).where(F.col("difference") != 0)


def orders_without_lines(sale_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders with no line at all; they drop out of the fact table."""
    return sale_orders.select("order_id", "order_code", "status_code").join(
        order_lines.select("order_id"), "order_id", "left_anti"
    )


def customer_latest_order(sale_orders: DataFrame) -> DataFrame:
    """Each customer's most recent order (ties to the highest id) and order count."""
    g = sale_orders.groupBy("customer_id").agg(
        F.max_by(F.struct("order_id", "ordered_at", "site_id"), F.struct("ordered_at", "order_id")).alias("_o"),
        F.count(F.lit(1)).alias("orders"),
    )
    return g.select(
        "customer_id", F.col("_o.order_id").alias("order_id"), F.col("_o.ordered_at").alias("ordered_at"),
        F.col("_o.site_id").alias("site_id"), "orders",
    )


def order_code_period_check(sale_orders: DataFrame) -> DataFrame:
    """Orders whose code's second '-'-separated part is not the yyyyMM of the order time."""
    part = F.get(F.split("order_code", "-"), 1)
    expected = F.date_format("ordered_at", "yyyyMM")
    checked = sale_orders.select("order_id", "order_code", part.alias("period_in_code"), expected.alias("expected"))
    return checked.where(~F.col("period_in_code").eqNullSafe(F.col("expected")))


def late_loaded_orders(sale_orders: DataFrame, lag_hours: int = 24) -> DataFrame:
    """Orders recorded more than ``lag_hours`` after they were placed, per site and month.

    The load time is a UTC instant and the order time a wall clock read as
    UTC; the lag is their difference, independent of the session time zone.
    """
    created_utc = utc_wall_clock("created_at")
    lag_us = F.timestamp_diff("MICROSECOND", F.col("ordered_at"), created_utc)
    limit_us = lag_hours * 3_600_000_000
    g = sale_orders.select(
        "site_id", F.trunc(F.to_date("ordered_at"), "month").alias("month"), lag_us.alias("_lag")
    ).groupBy("site_id", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("_lag") > limit_us, 1)).alias("late_orders"),
        F.max("_lag").alias("_max"),
    )
    hours = F.floor(F.col("_max") / F.lit(3_600_000_000)).cast("long")
    return g.select("site_id", "month", "orders", "late_orders", hours.alias("max_lag_hours"))


def mart_key_duplicates(order_lines: DataFrame, sale_orders: DataFrame, listings: DataFrame) -> DataFrame:
    """(order code, product code) pairs carried by more than one distinct line.

    The fact table declares this pair unique; a NULL product code counts as
    its own value.
    """
    lines = distinct_lines(order_lines, "listing_id")
    joined = lines.join(sale_orders.select("order_id", "order_code"), "order_id").join(
        listings.select("listing_id", "product_code"), "listing_id"
    )
    return repeated_products(joined)


def repeated_products(lines: DataFrame) -> DataFrame:
    """(order code, product code) pairs on more than one of the lines, with how many."""
    return lines.groupBy("order_code", "product_code").agg(F.count(F.lit(1)).alias("lines")).where("lines > 1")


def shipping_cost_recovery(
    sale_orders: DataFrame,
    order_costs: DataFrame,
    shipments: DataFrame,
    web_sites: DataFrame,
    countries: DataFrame,
) -> DataFrame:
    """Per selling country and order month: shipping charged to customers
    against what couriers were paid for the same orders.

    Shipping charged sums the orders' shipping cost rows (type compared
    trimmed and case-insensitively; a second shipping row counts too, even
    though the header total leaves it out).  Courier cost paid sums the
    orders' shipments.  Both are in the country's currency.  ``recovery_pct``
    is ``100 * charged / paid`` rounded once to 2 places, NULL when nothing
    was paid.  Orders whose site or country is unknown are left out.

    Cost rows and shipments are summed per order first, so each side reaches
    the joins as one partially aggregated row per order.  The site dimension
    is broadcast after a row-count check, so a site that takes a large share
    of the orders never concentrates them in one join task.
    """
    charged = (
        order_costs.where(norm("cost_type") == SHIPPING)
        .groupBy("order_id")
        .agg(F.sum("amount").alias("_charged"))
    )
    paid = shipments.groupBy("order_id").agg(
        F.sum("courier_cost_local").alias("_paid"), F.count(F.lit(1)).alias("_shipments")
    )
    sites = broadcast_if_small(site_dimension(web_sites, countries).select("site_id", "country_code", "country_name"))
    orders = sale_orders.select("order_id", "site_id", F.trunc(F.to_date("ordered_at"), "month").alias("month"))
    joined = (
        orders.join(sites, "site_id", "inner")
        .join(charged, "order_id", "left")
        .join(paid, "order_id", "left")
    )
    g = joined.groupBy("country_code", "country_name", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("_shipments").alias("shipped_orders"),
        F.sum(F.coalesce("_charged", F.lit(0))).alias("charged"),
        F.sum(F.coalesce("_paid", F.lit(0))).alias("paid"),
    )
    return g.select(
        "country_code", "country_name", "month", "orders", "shipped_orders",
        F.col("charged").cast(dec(26, 4)).alias("shipping_charged_local"),
        F.col("paid").cast(dec(26, 4)).alias("courier_paid_local"),
        ratio_pct(F.col("charged"), F.col("paid")).alias("recovery_pct"),
    )


def courier_cost_comparison(
    shipments: DataFrame, sale_orders: DataFrame, web_sites: DataFrame, countries: DataFrame
) -> DataFrame:
    """Per selling country, currency, courier and shipment month: shipments,
    courier cost, mean cost per shipment and the courier's share of the
    country's shipments that month.

    The month is the UTC month of the shipment's creation; the country is
    the order's site's (the lowest site id if an order id repeats).
    Shipments of unknown orders, sites or countries are left out.  The mean is ``sum / count`` rounded once to 4 places and the
    share is rounded once to 2 places.  The shipments are aggregated first;
    the share's window runs over those few aggregated rows.
    """
    sites = broadcast_if_small(site_dimension(web_sites, countries).select("site_id", "country_code"))
    orders = sale_orders.groupBy("order_id").agg(F.min("site_id").alias("site_id"))
    ships = shipments.select(
        "order_id", "courier_name", "currency_code", "courier_cost_local",
        F.trunc(F.to_date(utc_wall_clock("created_at")), "month").alias("month"),
    )
    joined = ships.join(orders, "order_id", "inner").join(sites, "site_id", "inner")
    key = ["country_code", "currency_code", "courier_name", "month"]
    g = joined.groupBy(*key).agg(
        F.count(F.lit(1)).alias("shipments"), F.sum("courier_cost_local").alias("cost")
    )
    in_country = Window.partitionBy("country_code", "month")
    share = (F.col("shipments") * 100).cast(dec(14, 0)) / F.sum("shipments").over(in_country).cast(dec(12, 0))
    return g.select(
        *key,
        "shipments",
        F.col("cost").cast(dec(26, 4)).alias("cost_local"),
        rounded(F.try_divide(F.col("cost"), F.col("shipments").cast(dec(20, 0))), 4, 20).alias("avg_cost_local"),
        rounded(share, 2, 8).alias("share_pct"),
    )


def tracking_events(
    shipments: DataFrame, milestones: DataFrame, states: DataFrame, sale_orders: DataFrame, web_sites: DataFrame, countries: DataFrame
) -> DataFrame:
    """One tracking row per shipment and milestone, with its state's id, place and time.

    ``milestones`` has ``state_code``, ``place`` (NULL: the destination country of
    the order's site) and ``days`` after the shipment's creation; ``states`` has
    ``state_id`` and ``state_code``.  A milestone whose state is unknown gives no row.
    """
    steps = milestones.join(states.select("state_id", "state_code"), "state_code")
    countries_of = web_sites.select("site_id", "country_id").join(countries.select("country_id", "country_name"), "country_id")
    destination = sale_orders.select("order_id", "site_id").join(countries_of, "site_id").select("order_id", "country_name")
    events = shipments.select("shipment_id", "order_id", "created_at").join(destination, "order_id", "left").crossJoin(broadcast_if_small(steps))
    return events.select(
        "shipment_id", "state_id", "state_code", F.coalesce("place", "country_name").alias("place"),
        (utc_wall_clock("created_at") + F.make_dt_interval(F.col("days"))).alias("event_at"))
