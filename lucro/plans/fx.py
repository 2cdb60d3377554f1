"""Exchange rates: clean periods, current rates and as-of lookups.

Rates are local currency units per USD.  The raw history can hold two rows
for one (currency, start date) and periods that overlap the next one, so it
is first cleaned into half-open, non-overlapping periods; every lookup then
matches at most one period.  The rate history is catalogue data whose size
depends on currencies and days, not on sales volume, so Spark's size-checked
planning broadcasts it into the fact-side joins.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lucro.functions.money import dec, rounded
from lucro.operators.asof import attach_latest
from lucro.operators.broadcast import DEFAULT_MAX_ROWS
from lucro.operators.keys import first_per_key


def fx_period_cleanup(fx_rates: DataFrame) -> DataFrame:
    """One version per (currency, start date), lowest ``rate_id`` winning.

    ``effective_to`` is the earlier of the row's own end and the next kept
    start, so periods are ``[valid_from, effective_to)`` and a shared boundary
    date belongs to the later period.  Gaps stay gaps; NULL means open.
    """
    kept = first_per_key(
        fx_rates.select("rate_id", "quote_currency", "rate", "valid_from", "valid_to"),
        ["quote_currency", "valid_from"],
        ["rate_id"],
    )
    nxt = F.lead("valid_from").over(Window.partitionBy("quote_currency").orderBy("valid_from"))
    return kept.withColumn("effective_to", F.least(F.col("valid_to"), nxt)).select(
        "rate_id", "quote_currency", "rate", "valid_from", "effective_to"
    )


def corrected_rates(fx_rates: DataFrame) -> DataFrame:
    """The rates with corrections in force: of several rows for one (currency, start), the newest."""
    return first_per_key(fx_rates, ["quote_currency", "valid_from"], ["rate_id"], descending=True)


def current_fx_rates(fx_rates: DataFrame) -> DataFrame:
    """Per currency, the open row (``valid_to`` NULL) with the latest start, then lowest id."""
    open_rows = fx_rates.where(F.col("valid_to").isNull()).withColumn("neg_id", -F.col("rate_id"))
    latest = first_per_key(
        open_rows.select("quote_currency", "rate_id", "rate", "valid_from", "neg_id"),
        ["quote_currency"],
        ["valid_from", "neg_id"],
        descending=True,
    )
    return latest.select("quote_currency", "rate_id", "rate", "valid_from")


#: Periods of one currency up to which each row is tested against all of them; two years of months measured fastest so.
SHORT_HISTORY = 100


def attach_rate_asof(df: DataFrame, currency_col: str, date_col: str, periods: DataFrame, short: int = SHORT_HISTORY) -> DataFrame:
    """Attach ``rate_id`` and ``rate`` of the period containing ``date_col``, NULL without one.

    ``periods`` comes from :func:`fx_period_cleanup`.  While no currency has
    more than ``short`` periods, it is an equi-join on currency with the period
    bounds as residual condition, by broadcast where the size allows it.  A longer
    history, such as daily rates, is merged with the rows in order of time, so
    each row meets one period.
    """
    sizes = periods.groupBy("quote_currency").count().agg(F.sum("count"), F.max("count")).first()
    if (sizes[1] or 0) > short:
        found = attach_latest(df, currency_col, date_col, periods, "quote_currency", "valid_from", "_period")
        held = F.col("_period.effective_to").isNull() | (F.col(date_col) < F.col("_period.effective_to"))
        return found.select(*df.columns, *[F.when(held, F.col("_period")[c]).alias(c) for c in ("rate_id", "rate")])
    p = periods.select(
        F.col("quote_currency").alias("_fx_cur"),
        F.col("rate_id"),
        F.col("rate"),
        F.col("valid_from").alias("_fx_from"),
        F.col("effective_to").alias("_fx_to"),
    )
    if (sizes[0] or 0) <= DEFAULT_MAX_ROWS:
        p = F.broadcast(p)
    cond = (
        (F.col(currency_col) == F.col("_fx_cur"))
        & (F.col(date_col) >= F.col("_fx_from"))
        & (F.col("_fx_to").isNull() | (F.col(date_col) < F.col("_fx_to")))
    )
    return df.join(p, cond, "left").drop("_fx_cur", "_fx_from", "_fx_to")


def order_fx_asof(sale_orders: DataFrame, web_sites: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Rate in force for each order on its order date, in its site's currency.

    NULL rate when no period contains the date or the site is unknown; the
    order's own currency column is not used.
    """
    sites = web_sites.select("site_id", F.col("currency_code").alias("currency"))
    orders = sale_orders.select("order_id", "site_id", F.to_date("ordered_at").alias("order_date"))
    with_cur = orders.join(sites, "site_id", "left")
    rated = attach_rate_asof(with_cur, "currency", "order_date", fx_period_cleanup(fx_rates))
    return rated.select("order_id", "order_date", "currency", "rate_id", "rate")


def fx_coverage_gaps(sale_orders: DataFrame, web_sites: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """(currency, order day) pairs with orders but no rate in force, with their order count."""
    asof = order_fx_asof(sale_orders, web_sites, fx_rates)
    return (
        asof.where(F.col("rate").isNull())
        .groupBy("currency", "order_date")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def import_current_fx(import_lines: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Current open rate of each import's local currency, whatever its order date.

    This is how back-dated imports are valued; ``stored_rate_differs`` flags
    imports whose lines carry another rate (NULL when there is no open rate).
    """
    per_import = import_lines.groupBy("import_id").agg(
        F.min("local_currency").alias("local_currency"),
        F.min("fx_rate").alias("_lo"),
        F.max("fx_rate").alias("_hi"),
    )
    current = current_fx_rates(fx_rates).select(
        F.col("quote_currency").alias("local_currency"), "rate_id", "rate"
    )
    joined = per_import.join(current, "local_currency", "left")
    differs = F.when(
        F.col("rate").isNull(), F.lit(None).cast("boolean")
    ).otherwise((F.col("_lo") != F.col("rate")) | (F.col("_hi") != F.col("rate")))
    return joined.select("import_id", "local_currency", "rate_id", "rate", differs.alias("stored_rate_differs"))


def fx_rate_moves(fx_rates: DataFrame, jump_pct: float = 5.0) -> DataFrame:
    """Change of each currency's USD rate from its previous period.

    Over the cleaned periods of :func:`fx_period_cleanup`, every period is set
    against the one before it in the same currency: ``change`` is the rate
    difference, ``change_pct`` is ``100 * change / previous rate`` rounded
    once to 4 places, ``gap_days`` counts the days between the end of the
    previous period and this start (0 when they touch) and ``is_jump`` marks
    moves of at least ``jump_pct`` percent either way.  The first period of a
    currency has NULL in all of them.  A currency's history is one row per
    period, so the window per currency stays small whatever the sales volume.
    """
    periods = fx_period_cleanup(fx_rates)
    prev = F.lag(F.struct("rate_id", "rate", "effective_to")).over(
        Window.partitionBy("quote_currency").orderBy("valid_from")
    )
    moved = periods.withColumn("_prev", prev)
    change = (F.col("rate") - F.col("_prev.rate")).cast(dec(15, 6))
    pct = rounded(F.try_divide(change.cast(dec(16, 6)) * F.lit(100), F.col("_prev.rate")), 4, 12)
    return moved.select(
        "quote_currency", "rate_id", "valid_from", "effective_to", "rate",
        F.col("_prev.rate_id").alias("prev_rate_id"),
        F.col("_prev.rate").alias("prev_rate"),
        change.alias("change"),
        pct.alias("change_pct"),
        F.datediff("valid_from", F.col("_prev.effective_to")).alias("gap_days"),
        (F.abs(pct) >= F.lit(Decimal(str(jump_pct)))).alias("is_jump"),
    )
