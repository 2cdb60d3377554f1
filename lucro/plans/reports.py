"""KPI reports over the unified sales fact.

Every report is a grouped aggregate: Spark aggregates partially on each map
task and merges per group after one shuffle, so a hot site or brand costs no
more than a cold one.  Sums of stored 4-place money are rounded to 2 places
at the end; ratios divide the unrounded sums (NULL when revenue sums to 0);
"mean of line percents" is an unweighted ``sum / count`` rounded once.
Reports sorted by a value put NULL first when sorting descending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lucro.functions.money import dec, mean_of, ratio_pct, rounded


def _money(col: str, name: str | None = None):
    return rounded(F.col(col), 2, 26).alias(name or col)


def _sums(*cols: str):
    return [F.sum(c).alias(c) for c in cols]


def category_profitability(mart: DataFrame) -> DataFrame:
    """Per category: distinct orders, units, revenue, cost, margin and margin ratio."""
    g = mart.groupBy("category").agg(
        F.countDistinct("order_code").alias("orders"),
        F.sum("quantity").alias("units"),
        *_sums("revenue_usd", "total_cost_usd", "margin_usd"),
    )
    out = g.select(
        "category",
        "orders",
        F.col("units").cast(dec(24, 2)).alias("units"),
        _money("revenue_usd"),
        _money("total_cost_usd"),
        _money("margin_usd"),
        ratio_pct(F.col("margin_usd"), F.col("revenue_usd")).alias("margin_pct"),
    )
    return out.orderBy(F.desc_nulls_first("margin_usd"), "category")


def brand_effectiveness(mart: DataFrame) -> DataFrame:
    """Per brand: distinct sites and orders, revenue, margin and mean line percent.

    Lines are first summed per (brand, site, order), so the two distinct counts
    expand one row per order and site, not every line.
    """
    per_order = mart.groupBy("brand", "site_id", "order_code").agg(
        *_sums("revenue_usd", "margin_usd"),
        F.sum("margin_pct").alias("pct_sum"),
        F.count(F.lit(1)).alias("lines"),
    )
    g = per_order.groupBy("brand").agg(
        F.count_distinct("site_id").alias("sites"),
        F.count_distinct("order_code").alias("orders"),
        *_sums("revenue_usd", "margin_usd", "pct_sum", "lines"),
    )
    out = g.select(
        "brand",
        "sites",
        "orders",
        _money("revenue_usd"),
        _money("margin_usd"),
        mean_of(F.col("pct_sum"), F.col("lines"), 2, 10).alias("avg_margin_pct"),
    )
    return out.orderBy(F.desc_nulls_first("margin_usd"), "brand")


def country_margin(mart: DataFrame) -> DataFrame:
    """Per selling country: distinct orders, revenue, cost, margin and margin ratio."""
    g = mart.groupBy("country_code", "country_name").agg(
        F.countDistinct("order_code").alias("orders"),
        *_sums("revenue_usd", "total_cost_usd", "margin_usd"),
    )
    out = g.select(
        "country_code",
        "country_name",
        "orders",
        _money("revenue_usd"),
        _money("total_cost_usd"),
        _money("margin_usd"),
        ratio_pct(F.col("margin_usd"), F.col("revenue_usd")).alias("margin_pct"),
    )
    return out.orderBy(F.desc_nulls_first("margin_usd"), "country_code")


def product_buy_vs_sell(mart: DataFrame) -> DataFrame:
    """Per (product code, name, category): units, mean buy cost, mean sell price and totals."""
    unit_price = F.when(F.col("quantity") != 0, F.col("revenue_usd") / F.col("quantity"))
    g = mart.groupBy("product_code", "product_name", "category").agg(
        F.sum("quantity").alias("quantity"),
        F.sum("unit_cost_usd").alias("cost_sum"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(unit_price).alias("price_sum"),
        F.count(unit_price).alias("price_n"),
        *_sums("revenue_usd", "total_cost_usd", "margin_usd"),
    )
    out = g.select(
        "product_code",
        "product_name",
        "category",
        F.col("quantity").cast(dec(24, 2)).alias("quantity"),
        mean_of(F.col("cost_sum"), F.col("lines"), 4, 20).alias("avg_unit_cost_usd"),
        mean_of(F.col("price_sum"), F.col("price_n"), 4, 20).alias("avg_unit_price_usd"),
        _money("revenue_usd"),
        _money("total_cost_usd"),
        _money("margin_usd"),
    )
    return out.orderBy(F.desc_nulls_first("margin_usd"), "product_code", "product_name", "category")


def logistics_efficiency(mart: DataFrame) -> DataFrame:
    """Per country: logistics, revenue and logistics as a percent of revenue.

    Header costs repeat on every line of an order, so multi-line orders count
    them once per line, as the fact table stores them.
    """
    g = mart.groupBy("country_code", "country_name").agg(*_sums("logistics_usd", "revenue_usd"))
    out = g.select(
        "country_code",
        "country_name",
        _money("logistics_usd"),
        _money("revenue_usd"),
        ratio_pct(F.col("logistics_usd"), F.col("revenue_usd")).alias("logistics_pct"),
    )
    return out.orderBy(F.desc_nulls_first("logistics_pct"), "country_code")


def category_drilldown(mart: DataFrame, category: str = "aceites esenciales") -> DataFrame:
    """One category's revenue, cost, margin and margin ratio; no row when absent."""
    g = mart.where(F.col("category") == F.lit(category)).groupBy("category").agg(
        *_sums("revenue_usd", "total_cost_usd", "margin_usd")
    )
    return g.select(
        "category",
        _money("revenue_usd"),
        _money("total_cost_usd"),
        _money("margin_usd"),
        ratio_pct(F.col("margin_usd"), F.col("revenue_usd")).alias("margin_pct"),
    )


def brand_vs_cost(mart: DataFrame) -> DataFrame:
    """Per brand: revenue, total cost, margin and mean line margin percent."""
    g = mart.groupBy("brand").agg(
        *_sums("revenue_usd", "total_cost_usd", "margin_usd"),
        F.sum("margin_pct").alias("pct_sum"),
        F.count(F.lit(1)).alias("lines"),
    )
    out = g.select(
        "brand",
        _money("revenue_usd"),
        _money("total_cost_usd"),
        _money("margin_usd"),
        mean_of(F.col("pct_sum"), F.col("lines"), 2, 10).alias("avg_margin_pct"),
    )
    return out.orderBy(F.desc_nulls_first("margin_usd"), "brand")


def country_cost_breakdown(mart: DataFrame) -> DataFrame:
    """Per country: revenue, logistics, total cost and margin."""
    g = mart.groupBy("country_code", "country_name").agg(
        *_sums("revenue_usd", "logistics_usd", "total_cost_usd", "margin_usd")
    )
    out = g.select(
        "country_code",
        "country_name",
        _money("revenue_usd"),
        _money("logistics_usd"),
        _money("total_cost_usd"),
        _money("margin_usd"),
    )
    return out.orderBy(F.desc_nulls_first("margin_usd"), "country_code")


def top_sites_by_margin(mart: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` sites with the highest rounded margin; ties by country then site code."""
    g = mart.groupBy("country_code", "country_name", "site_code", "brand").agg(
        *_sums("revenue_usd", "total_cost_usd", "margin_usd"),
        F.sum("margin_pct").alias("pct_sum"),
        F.count(F.lit(1)).alias("lines"),
    )
    out = g.select(
        "country_code",
        "country_name",
        "site_code",
        "brand",
        _money("revenue_usd"),
        _money("total_cost_usd"),
        _money("margin_usd"),
        mean_of(F.col("pct_sum"), F.col("lines"), 2, 10).alias("avg_margin_pct"),
    )
    return out.orderBy(F.desc_nulls_first("margin_usd"), "country_code", "site_code").limit(n)


LATEST_SALES_COLUMNS = [
    "line_id", "order_date", "country_name", "site_code", "brand", "category", "product_code",
    "product_name", "revenue_usd", "total_cost_usd", "margin_usd", "margin_pct",
]


def latest_sales(mart: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest fact rows (date descending, then order code and line)."""
    return (
        mart.orderBy(F.desc("order_date"), "order_code", "line_id")
        .limit(n)
        .select(*LATEST_SALES_COLUMNS)
    )


def monthly_margin_by_country(mart: DataFrame) -> DataFrame:
    """Per (month, country): distinct orders, revenue, cost, margin and margin ratio."""
    g = mart.groupBy(F.trunc("order_date", "month").alias("month"), "country_code").agg(
        F.countDistinct("order_code").alias("orders"),
        *_sums("revenue_usd", "total_cost_usd", "margin_usd"),
    )
    out = g.select(
        "month",
        "country_code",
        "orders",
        _money("revenue_usd"),
        _money("total_cost_usd"),
        _money("margin_usd"),
        ratio_pct(F.col("margin_usd"), F.col("revenue_usd")).alias("margin_pct"),
    )
    return out.orderBy("month", "country_code")


def currency_exposure(mart: DataFrame) -> DataFrame:
    """Per site currency: local revenue, its USD value and the implied mean rate."""
    g = mart.groupBy(F.col("currency_code").alias("currency")).agg(
        F.sum("subtotal_local").alias("local_revenue"), F.sum("revenue_usd").alias("revenue_usd")
    )
    avg_rate = F.try_divide(F.col("local_revenue").cast(dec(26, 4)), F.col("revenue_usd").cast(dec(26, 4)))
    return g.select(
        "currency",
        F.col("local_revenue").cast(dec(26, 4)).alias("local_revenue"),
        _money("revenue_usd"),
        rounded(avg_rate, 6, 20).alias("avg_rate"),
    ).orderBy("currency")


def margin_by_order_status(mart: DataFrame, sale_orders: DataFrame) -> DataFrame:
    """Per order status: fact lines, revenue and margin (cancelled and returned included)."""
    g = mart.join(sale_orders.select("order_id", "status_code"), "order_id").groupBy("status_code").agg(
        F.count(F.lit(1)).alias("lines"), *_sums("revenue_usd", "margin_usd")
    )
    return g.select("status_code", "lines", _money("revenue_usd"), _money("margin_usd")).orderBy("status_code")


def customer_cohort_margin(mart: DataFrame, sale_orders: DataFrame) -> DataFrame:
    """Per (cohort month, order month): customers, orders, revenue, margin and margin ratio.

    A customer's cohort is the month of their first order in ``sale_orders``
    (lines or not); an order's customer is its lowest ``customer_id``.  Fact
    lines of orders without a known customer keep a NULL cohort.  Aggregated
    in three steps (order, customer, cell) so the distinct counts need no row
    expansion and a customer with many orders costs one partial row per task.
    """
    month = F.trunc(F.to_date("ordered_at"), "month")
    customer_of = sale_orders.groupBy("order_id").agg(F.min("customer_id").alias("customer_id"))
    cohorts = (
        sale_orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(month).alias("cohort_month"))
    )
    lines = mart.select(
        "order_id", F.trunc("order_date", "month").alias("order_month"), "revenue_usd", "margin_usd"
    )
    joined = lines.join(customer_of, "order_id", "left").join(cohorts, "customer_id", "left")
    cell = ["cohort_month", "order_month"]
    per_order = joined.groupBy(*cell, "customer_id", "order_id").agg(*_sums("revenue_usd", "margin_usd"))
    per_customer = per_order.groupBy(*cell, "customer_id").agg(
        F.count(F.lit(1)).alias("orders"), *_sums("revenue_usd", "margin_usd")
    )
    g = per_customer.groupBy(*cell).agg(
        F.count("customer_id").alias("customers"),
        F.sum("orders").alias("orders"),
        *_sums("revenue_usd", "margin_usd"),
    )
    out = g.select(
        *cell,
        "customers",
        F.col("orders").cast("long").alias("orders"),
        _money("revenue_usd"),
        _money("margin_usd"),
        ratio_pct(F.col("margin_usd"), F.col("revenue_usd")).alias("margin_pct"),
    )
    return out.orderBy(F.asc_nulls_first("cohort_month"), "order_month")


CANCELLED = "cancelada"
RETURNED = "devuelta"


def returns_margin_impact(mart: DataFrame, sale_orders: DataFrame) -> DataFrame:
    """Per brand and order month: fact lines, revenue and margin, the part of
    each that cancelled and returned orders account for, and the percent of
    revenue they take.

    An order's status is its lowest status code, compared trimmed and in
    lower case; lines of orders without a status count in the totals only.
    One aggregate with conditional sums, combined map-side.
    """
    status = sale_orders.groupBy("order_id").agg(F.min(F.lower(F.trim("status_code"))).alias("_status"))
    lines = mart.select(
        "order_id", "brand", F.trunc("order_date", "month").alias("month"), "revenue_usd", "margin_usd"
    ).join(status, "order_id", "left")

    def part(col: str, code: str):
        return F.coalesce(F.sum(F.when(F.col("_status") == code, F.col(col))), F.lit(0))

    g = lines.groupBy("brand", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        *_sums("revenue_usd", "margin_usd"),
        part("revenue_usd", CANCELLED).alias("cancelled_revenue_usd"),
        part("revenue_usd", RETURNED).alias("returned_revenue_usd"),
        part("margin_usd", CANCELLED).alias("cancelled_margin_usd"),
        part("margin_usd", RETURNED).alias("returned_margin_usd"),
    )
    lost = F.col("cancelled_revenue_usd") + F.col("returned_revenue_usd")
    return g.select(
        "brand", "month", "lines",
        _money("revenue_usd"), _money("margin_usd"),
        _money("cancelled_revenue_usd"), _money("returned_revenue_usd"),
        _money("cancelled_margin_usd"), _money("returned_margin_usd"),
        ratio_pct(lost, F.col("revenue_usd")).alias("lost_revenue_pct"),
    ).orderBy("brand", "month")


def top_listings_by_revenue(mart: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` listings with the highest USD revenue; ties to the lowest id."""
    g = mart.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum("revenue_usd").alias("revenue_usd"),
    )
    top = g.orderBy(F.desc("revenue_usd"), "listing_id").limit(k)
    return top.select(
        "listing_id", "lines", F.col("units").cast(dec(24, 2)).alias("units"), _money("revenue_usd")
    )


def margin_pct_quantiles(mart: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of line margin percent per category.

    ``percentile_approx`` keeps a bounded sketch per group and merges them
    map-side; with accuracy 10000 the rank error stays within 0.01% of the
    group size.
    """
    pcts = F.percentile_approx(F.col("margin_pct"), [0.25, 0.5, 0.75], accuracy)
    g = mart.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), pcts.alias("_q"))
    return g.select(
        "category",
        "lines",
        F.col("_q")[0].cast(dec(8, 2)).alias("p25"),
        F.col("_q")[1].cast(dec(8, 2)).alias("p50"),
        F.col("_q")[2].cast(dec(8, 2)).alias("p75"),
    ).orderBy("category")
