"""The retail extract and the unified sales fact (the mart).

Plan shape, chosen for a large cluster:

* re-delivered copies of an order line are collapsed by an aggregate that
  combines map-side, so copies never pile up in one task; the lines then
  join the order headers (with their per-order courier totals) by
  ``order_id``, as a broadcast join while headers are small and as a
  sort-merge join with adaptive skew splitting beyond that;
* sites, countries and rate periods are catalogue data whose size does not
  grow with sales; Spark's size-checked planning broadcasts them;
* the listing join shuffles the fact by ``listing_id``; one listing carries a
  tenth of all lines, which adaptive execution splits as a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lucro.functions.money import dec, per_rate, rounded, to_dec
from lucro.operators.allocation import prorate
from lucro.operators.broadcast import broadcast_if_small
from lucro.plans.fx import attach_rate_asof, fx_period_cleanup
from lucro.plans.products import UNMAPPED_CATEGORY, UNMAPPED_NAME, listing_context

MART_COLUMNS = [
    "line_id", "order_date", "country_code", "country_name", "site_id", "site_code", "brand",
    "order_code", "product_code", "listing_name", "product_name", "category", "quantity",
    "unit_price_local", "subtotal_local", "tax_local", "courier_local", "fx_rate", "revenue_usd",
    "unit_cost_usd", "logistics_usd", "total_cost_usd", "margin_usd", "margin_pct",
]

#: What the fact takes from an order line.
LINE_COLUMNS = ["line_id", "order_id", "listing_id", "quantity", "unit_price_local", "subtotal_local"]

EXTRACT_COLUMNS = [
    "line_id", "order_date", "country_code", "country_name", "site_id", "site_code", "brand",
    "order_code", "tax_total", "cost_total", "quantity", "unit_price_local", "subtotal_local",
    "commercial_name", "courier_local",
]


def distinct_lines(order_lines: DataFrame, *cols: str) -> DataFrame:
    """Order lines with re-delivered copies collapsed on (order_id, line_id).

    The collapse is an aggregate, so every map task folds the copies it holds
    before the shuffle: a line delivered any number of times sends at most one
    row per map task, and the exchange on (order_id, line_id) stays even.
    Later joins on ``order_id`` broadcast a small side or shuffle by order,
    where adaptive execution splits an order that holds many lines.
    """
    keep = list(dict.fromkeys(["line_id", "order_id", *cols]))
    return order_lines.select(*keep).dropDuplicates(["order_id", "line_id"])


def order_courier_cost(sale_orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per order of ``sale_orders``: shipment count and summed courier cost (0 without)."""
    per_order = shipments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("shipments"), F.sum("courier_cost_local").alias("courier_local")
    )
    return sale_orders.select("order_id").join(per_order, "order_id", "left").select(
        "order_id",
        F.coalesce("shipments", F.lit(0)).cast("long").alias("shipments"),
        F.coalesce("courier_local", F.lit(0)).cast(dec(26, 4)).alias("courier_local"),
    )


def site_dimension(web_sites: DataFrame, countries: DataFrame, require_country: bool = True) -> DataFrame:
    """Sites with brand, country and currency: one row per site, a catalogue."""
    sites = web_sites.select(
        "site_id", "site_code", F.col("brand_name").alias("brand"), "country_id", "currency_code"
    )
    ctry = countries.select("country_id", F.col("iso_code").alias("country_code"), "country_name")
    return sites.join(ctry, "country_id", "inner" if require_country else "left").drop("country_id")


def sales_extract(
    order_lines: DataFrame,
    sale_orders: DataFrame,
    web_sites: DataFrame,
    countries: DataFrame,
    listings: DataFrame,
    shipments: DataFrame,
    require_country: bool = True,
    listing_dim: DataFrame | None = None,
    prorate_header: bool = False,
    courier_digits: int = 16,
) -> DataFrame:
    """Order lines joined to order, site, brand, country and listing.

    One row per distinct ``line_id`` whose order, listing, site (and
    country, unless ``require_country`` is off) exist.  Country and brand are
    the selling site's.  Header tax and costs are copied to every line;
    courier cost is the sum over the order's shipments, so several shipments
    never multiply lines.  Extra columns used downstream: ``order_id``,
    ``listing_id``, ``currency_code`` (the site's), ``ordered_at``.

    ``listing_dim`` replaces the bare listings with an enriched listing
    dimension.  The site dimension is broadcast after a size check; the
    listing join is a shuffle join on ``listing_id`` when listings are large.
    """
    lines = distinct_lines(order_lines, *LINE_COLUMNS)
    courier = shipments.groupBy("order_id").agg(F.sum("courier_cost_local").alias("_courier"))
    orders = sale_orders.select(
        "order_id", "order_code", "site_id", "ordered_at", "tax_total", "cost_total"
    ).join(courier, "order_id", "left")
    sites = broadcast_if_small(site_dimension(web_sites, countries, require_country))
    lst = listing_dim if listing_dim is not None else listings.select("listing_id", "commercial_name")
    with_orders = lines.join(orders, "order_id", "inner").withColumn("order_date", F.to_date("ordered_at"))
    if prorate_header:
        with_orders = prorate(
            with_orders, "order_id", "subtotal_local", "line_id", {"tax_share": "tax_total", "cost_share": "cost_total"}
        )
    joined = with_orders.join(lst, "listing_id", "inner").join(sites, "site_id", "inner")
    extra = [c for c in joined.columns if c not in EXTRACT_COLUMNS and c not in (
        "order_id", "listing_id", "currency_code", "ordered_at", "_courier")]
    return joined.select(
        "line_id",
        "order_date",
        "country_code",
        "country_name",
        "site_id",
        "site_code",
        "brand",
        "order_code",
        "tax_total",
        "cost_total",
        "quantity",
        "unit_price_local",
        "subtotal_local",
        "commercial_name",
        F.coalesce("_courier", F.lit(0)).cast(dec(courier_digits, 4)).alias("courier_local"),
        "order_id",
        "listing_id",
        "currency_code",
        "ordered_at",
        *extra,
    )


def capped_extract(extract: DataFrame, n: int = 500) -> DataFrame:
    """The first ``n`` extract rows by (order_code, line_id): a preview, planned as a top-k."""
    return extract.orderBy("order_code", "line_id").limit(n).select(*EXTRACT_COLUMNS)


def line_money(
    subtotal: Column,
    cost_total: Column,
    quantity: Column,
    rate: Column,
    goods_usd: Column,
    units: Column,
) -> dict[str, Column]:
    """Exact USD conversion and margin of one line, each rounded once.

    ``goods_usd / units`` is the product's exact USD unit cost, so the goods
    cost of the line is ``goods_usd * quantity / units``.  With ``r`` the
    rate: revenue = subtotal / r, logistics = header costs / r, total =
    goods + logistics, margin = revenue - total and the percent is
    ``100 * (subtotal - costs - goods * r) / subtotal``, 0 when revenue is 0.
    A rate that is not positive converts to 0.
    """
    has_cost = goods_usd.isNotNull() & units.isNotNull() & (units != 0)
    goods = F.when(
        has_cost,
        (to_dec(goods_usd, 26, 4) * to_dec(quantity, 14, 2)).cast(dec(24, 6)) / to_dec(units, 16, 2),
    ).otherwise(F.lit(0).cast(dec(38, 18)))
    unit_cost = F.when(has_cost, to_dec(goods_usd, 22, 4) / to_dec(units, 16, 2)).otherwise(F.lit(0))
    revenue = per_rate(subtotal, rate)
    logistics = per_rate(cost_total, rate)
    total = goods + logistics
    margin = revenue - total
    positive = rate > 0
    local_margin = (
        to_dec(subtotal, 16, 4) - to_dec(cost_total, 16, 4) - goods.cast(dec(26, 18)) * to_dec(rate, 14, 6)
    )
    pct = F.when(
        positive & (subtotal != 0),
        (local_margin.cast(dec(32, 20)) * F.lit(100)) / to_dec(subtotal, 16, 4),
    ).otherwise(F.lit(0))
    cols = {
        "revenue_usd": rounded(revenue, 4, 16),
        "unit_cost_usd": rounded(unit_cost, 4, 16),
        "logistics_usd": rounded(logistics, 4, 16),
        "total_cost_usd": rounded(total, 4, 16),
        "margin_usd": rounded(margin, 4, 16),
        "margin_pct": rounded(pct, 2, 8),
    }
    return {name: c.alias(name) for name, c in cols.items()}


def price_lines(
    order_lines: DataFrame,
    sale_orders: DataFrame,
    web_sites: DataFrame,
    countries: DataFrame,
    listings: DataFrame,
    shipments: DataFrame,
    fx_rates: DataFrame,
    base_products: DataFrame,
    import_lines: DataFrame,
    header_costs: str = "repeat",
    courier_digits: int = 16,
) -> DataFrame:
    """Extract lines with the USD rate of their day and the sums behind their unit cost.

    ``rate`` is NULL where the site's currency has no rate period on the order
    date.  ``tax_local`` and ``cost_local`` are the header's tax and costs as
    :func:`unify_sales` describes.
    """
    if header_costs not in ("repeat", "prorate"):
        raise ValueError(f"header_costs must be 'repeat' or 'prorate', not {header_costs!r}")
    extract = sales_extract(
        order_lines, sale_orders, web_sites, countries, listings, shipments,
        listing_dim=listing_context(listings, base_products, import_lines),
        prorate_header=header_costs == "prorate", courier_digits=courier_digits,
    )
    tax, costs = ("tax_share", "cost_share") if header_costs == "prorate" else ("tax_total", "cost_total")
    rated = attach_rate_asof(extract, "currency_code", "order_date", fx_period_cleanup(fx_rates))
    return rated.withColumn("tax_local", F.col(tax).cast(dec(16, 4))).withColumn("cost_local", F.col(costs))


def unify_sales(*tables: DataFrame, header_costs: str = "repeat", keep_unrated: bool = False) -> DataFrame:
    """The unified sales fact: one row per sold line, in USD, with margin.

    ``tables`` are those of :func:`price_lines`.  ``header_costs`` decides how
    an order's header tax and costs reach its lines: ``"repeat"`` copies them
    to every line (multi-line orders then count them once per line),
    ``"prorate"`` splits them by line subtotal with exact remainders.

    Lines whose site currency has no rate period on the order date are left
    out, or kept without USD values when ``keep_unrated`` is set.  Besides the
    mart columns it keeps ``order_id``, ``listing_id``, ``currency_code`` and
    ``mapped`` (the listing's product code matched the product master) for
    reports.
    """
    lines = price_lines(*tables, header_costs=header_costs)
    if not keep_unrated:
        lines = lines.where(F.col("rate").isNotNull())
    money = line_money(
        F.col("subtotal_local"), F.col("cost_local"), F.col("quantity"), F.col("rate"),
        F.col("goods_usd"), F.col("units"),
    )
    return lines.select(
        "line_id", "order_date", "country_code", "country_name", "site_id", "site_code", "brand",
        "order_code", "product_code",
        F.trim("commercial_name").alias("listing_name"),
        "product_name", "category", "quantity", "unit_price_local", "subtotal_local", "tax_local",
        "courier_local",
        F.col("rate").cast(dec(16, 6)).alias("fx_rate"),
        money["revenue_usd"], money["unit_cost_usd"], money["logistics_usd"],
        money["total_cost_usd"], money["margin_usd"], money["margin_pct"],
        "order_id", "listing_id", "currency_code", "mapped",
    )


STUB_COLUMNS = [
    "line_id", "order_date", "country_code", "site_id", "brand", "order_code", "product_code",
    "quantity", "subtotal_local", "tax_local", "courier_local", "fx_rate", "revenue_usd",
    "logistics_usd", "total_cost_usd", "margin_usd", "margin_pct",
]


def unify_sales_stub(
    order_lines: DataFrame,
    sale_orders: DataFrame,
    web_sites: DataFrame,
    countries: DataFrame,
    listings: DataFrame,
    shipments: DataFrame,
) -> DataFrame:
    """The fact table built without rate or product lookups.

    Rate 1, every product unmapped at zero cost and the product code taken
    from the listing's commercial name as stored.  Lines need an order, a
    listing and a site; a missing country leaves the country columns NULL.
    """
    extract = sales_extract(
        order_lines, sale_orders, web_sites, countries, listings, shipments, require_country=False
    )
    one = F.lit(1).cast(dec(14, 6))
    money = line_money(
        F.col("subtotal_local"), F.col("cost_total"), F.col("quantity"), one,
        F.lit(None).cast(dec(26, 4)), F.lit(None).cast(dec(24, 2)),
    )
    return extract.select(
        "line_id", "order_date", "country_code", "country_name", "site_id", "site_code", "brand",
        "order_code",
        F.col("commercial_name").alias("product_code"),
        F.trim("commercial_name").alias("listing_name"),
        F.lit(UNMAPPED_NAME).alias("product_name"),
        F.lit(UNMAPPED_CATEGORY).alias("category"),
        "quantity", "unit_price_local", "subtotal_local",
        F.col("tax_total").alias("tax_local"),
        "courier_local",
        one.cast(dec(16, 6)).alias("fx_rate"),
        money["revenue_usd"], money["unit_cost_usd"], money["logistics_usd"],
        money["total_cost_usd"], money["margin_usd"], money["margin_pct"],
        "order_id", "listing_id", "currency_code",
    )
