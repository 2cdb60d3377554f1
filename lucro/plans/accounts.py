"""Figures for the accounts: stock value, receipts against imports, sales tax, and listings that sell at a loss."""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lucro.functions.money import dec, rounded, to_dec
from lucro.functions.text import norm
from lucro.plans.fx import current_fx_rates
from lucro.plans.inventory import RECEIPT, distinct_movements, signed_quantity
from lucro.plans.products import product_unit_cost

IMPORT_ORIGIN = "importacion"
#: Orders in these states owe no sales tax.
UNTAXED_STATES = ("cancelada", "devuelta")


def month_ends(first_year: int, last_year: int) -> list[dt.date]:
    """The last day of every month of some years."""
    return [dt.date(year, month, calendar.monthrange(year, month)[1])
            for year in range(first_year, last_year + 1) for month in range(1, 13)]


def month_end_stock_value(import_lines: DataFrame, stock_movements: DataFrame, ends: Sequence[dt.date]) -> DataFrame:
    """Units on hand, overdrawn units and buying value per product at the end of each given day.

    Movements count by the day on which they happened, however late they were
    posted.  A lot below zero doesn't lower the value of others.  One aggregate
    over the ledger gives each lot's balance at all days; rows are combined
    before the shuffle, so a busy lot costs one row per task.
    """
    day, signed = F.to_date("moved_at"), signed_quantity(F.col("movement_type"), F.col("quantity"))
    balances = distinct_movements(stock_movements).groupBy("lot_code").agg(
        *[F.sum(F.when(day <= F.lit(end), signed)).alias(f"at_{k}") for k, end in enumerate(ends)])
    lots = import_lines.groupBy("lot_code").agg(F.min_by(F.struct("product_code", "unit_cost_usd"), "import_line_id").alias("lot"))
    by_end = F.array(*[F.struct(F.lit(end).alias("month_end"), F.col(f"at_{k}").cast(dec(24, 2)).alias("balance")) for k, end in enumerate(ends)])
    held = balances.join(lots, "lot_code").select("lot.*", F.inline(by_end)).where("balance is not null")
    stock = F.greatest("balance", F.lit(0).cast(dec(24, 2)))
    totals = held.groupBy("month_end", "product_code").agg(
        F.sum(stock).alias("units"), F.sum(stock - F.col("balance")).alias("overdrawn"),
        F.sum(to_dec(stock, 18, 2) * to_dec("unit_cost_usd", 14, 4)).alias("value"))
    return totals.select("month_end", "product_code", F.col("units").cast(dec(24, 2)).alias("units"),
                         F.col("overdrawn").cast(dec(24, 2)).alias("overdrawn_units"), rounded(F.col("value"), 2, 26).alias("value_usd"))


def import_receipt_match(import_lines: DataFrame, stock_movements: DataFrame) -> DataFrame:
    """What each import lot ordered against what the stock ledger received for it.

    ``status`` is ``awaited`` or ``early`` while the lot hasn't arrived, else
    ``missing``, ``short``, ``over`` or ``matched``.
    """
    lots = import_lines.groupBy("lot_code").agg(
        F.sum("quantity").cast(dec(24, 2)).alias("ordered"), F.max("arrived_on").alias("_arrived"),
        F.min_by(F.struct("supplier_code", "unit_cost_usd"), "import_line_id").alias("_first"))
    receipts = distinct_movements(stock_movements).where(
        (norm("movement_type") == RECEIPT) & (norm("origin") == IMPORT_ORIGIN) & (F.col("quantity") > 0)
    ).groupBy("lot_code").agg(F.sum("quantity").alias("_received"))
    known = lots.join(receipts, "lot_code", "left").withColumn("received", F.coalesce("_received", F.lit(0)).cast(dec(24, 2)))
    nothing, difference = F.col("received") == 0, F.col("received") - F.col("ordered")
    status = (F.when(F.col("_arrived").isNull(), F.when(nothing, "awaited").otherwise("early"))
              .when(nothing, "missing").when(difference < 0, "short").when(difference > 0, "over").otherwise("matched"))
    return known.select(
        "lot_code", "_first.supplier_code", "ordered", "received", difference.cast(dec(24, 2)).alias("difference"),
        rounded(to_dec(difference, 20, 2) * to_dec("_first.unit_cost_usd", 14, 4), 4, 26).alias("difference_usd"), status.alias("status"))


def sales_tax_return(sale_orders: DataFrame, web_sites: DataFrame, countries: DataFrame) -> DataFrame:
    """Tax charged and tax due per country, currency and month, over orders that were neither cancelled nor returned.

    The country is the selling site's.  Tax due is rounded order by order.
    """
    rates = web_sites.select("site_id", "country_id").join(countries.select("country_id", "iso_code", "tax_rate"), "country_id")
    owed = sale_orders.where(~F.coalesce(norm("status_code").isin(*UNTAXED_STATES), F.lit(False))).join(rates, "site_id")
    due = F.round(to_dec("gross_total", 16, 4) * to_dec("tax_rate", 6, 4), 4)
    totals = owed.groupBy(F.col("iso_code").alias("country_code"), "currency_code", F.trunc(F.to_date("ordered_at"), "month").alias("month")).agg(
        F.count("*").alias("orders"), F.sum("gross_total").alias("taxable"), F.sum("tax_total").alias("charged"), F.sum(due).alias("due"))
    money = {"taxable_local": F.col("taxable"), "charged_local": F.col("charged"), "due_local": F.col("due"), "gap_local": F.col("charged") - F.col("due")}
    return totals.select("country_code", "currency_code", "month", "orders", *[v.cast(dec(26, 4)).alias(name) for name, v in money.items()])


def list_price_margin(
    listings: DataFrame, price_history: DataFrame, fx_rates: DataFrame, import_lines: DataFrame, base_products: DataFrame
) -> DataFrame:
    """Current list price of each active listing in USD against its product's buying cost.

    Figures that need an unknown price, rate or cost are NULL.  Of several open
    prices, the latest start counts, then the lowest id.
    """
    prices = price_history.where("valid_to is null").groupBy("listing_id").agg(
        F.max_by(F.struct("currency_code", "price"), F.struct("valid_from", -F.col("price_id"))).alias("_open"))
    rates = current_fx_rates(fx_rates).select(F.col("quote_currency").alias("currency_code"), F.when(F.col("rate") > 0, F.col("rate")).alias("_rate"))
    costs = product_unit_cost(import_lines, base_products).where("lots > 0").select("product_code", "unit_cost_usd")
    known = (listings.where("active").select("listing_id", "product_code").join(prices, "listing_id", "left")
             .select("listing_id", "product_code", "_open.currency_code", F.col("_open.price").alias("list_price"))
             .join(rates, "currency_code", "left").join(costs, "product_code", "left"))
    price, cost = to_dec("list_price", 16, 4), to_dec("unit_cost_usd", 16, 4)
    price_usd = price / to_dec("_rate", 14, 6)
    margin_local = (price - cost * to_dec("_rate", 14, 6)).cast(dec(30, 10))
    return known.select(
        "listing_id", "currency_code", "list_price", rounded(price_usd, 4, 26).alias("price_usd"), "unit_cost_usd",
        rounded(price_usd - cost, 4, 26).alias("margin_usd"),
        rounded(F.try_divide(margin_local * F.lit(100), price), 2, 30).alias("margin_pct"), (margin_local < 0).alias("at_loss"))
