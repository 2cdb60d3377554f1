"""The sales fact after a batch of changed order lines and headers, and its lines accounted for against the extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lucro.functions.money import dec
from lucro.operators.broadcast import broadcast_if_small
from lucro.plans.fx import attach_rate_asof, fx_period_cleanup
from lucro.plans.sales import MART_COLUMNS, distinct_lines


def with_changes(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The table's rows after a batch: ``changes`` has its columns and ``deleted``; copies of a changed row count once."""
    stays = table.join(changes.select(key), key, "left_anti")
    return stays.unionByName(changes.where("not deleted").dropDuplicates([key]).select(*table.columns))


def touched_lines(order_lines: DataFrame, mart: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Ids (``line_id``) of all lines that a batch can alter: its own, and those of its orders."""
    own = orders.select("order_id")
    return lines.select("line_id").union(order_lines.join(own, "order_id", "left_semi").select("line_id")).union(
        mart.join(own, "order_id", "left_semi").select("line_id")).distinct()


def line_changes(ids: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Lines among ``ids`` that differ between two states of the fact, each with its months and what readers of the fact see happen.

    Both states have ``has_rate`` and ``order_month``; readers only see lines with a
    rate.  ``change`` is null where nothing that readers see differs.  What readers see
    is compared by its SHA-256, so that only short rows have to meet.
    """
    seen = [c for c in MART_COLUMNS if c != "line_id"]
    hidden = [c for c in before.columns if c not in MART_COLUMNS]
    values = ["revenue_usd", "total_cost_usd", "margin_usd"]
    compared = F.struct(F.unhex(F.sha2(F.to_json(F.struct(*seen)), 256)).alias("seen"), *hidden)
    both = ids.join(before.select("line_id", compared.alias("old")), "line_id", "left").join(
        after.select("line_id", compared.alias("new"), *values), "line_id", "left")
    was, is_now = (F.coalesce(F.col(f"{side}.has_rate"), F.lit(False)) for side in ("old", "new"))
    same = F.col("old.seen").eqNullSafe(F.col("new.seen"))
    change = F.when(was & is_now & ~same, "changed").when(was & ~is_now, "removed").when(~was & is_now, "added")
    return both.where("not old <=> new").select(
        "line_id", change.alias("change"), *[F.when(is_now, F.col(c)).alias(c) for c in values],
        F.col("old.order_month").alias("old_month"), F.col("new.order_month").alias("new_month"),
        F.col("old").isNotNull().alias("was_held"), F.col("new").isNotNull().alias("is_held"))


#: Tasks that may share the lines of one month.
SLICES = 16


def with_fresh_lines(mart: DataFrame, found: DataFrame, fresh: DataFrame) -> DataFrame:
    """The fact with the lines of ``found`` (:func:`line_changes`) as they are in ``fresh``, gathered by order month.

    Rows are moved once: old and fresh rows meet in slices of their month, in which
    they can be written.  A line that leaves a month, or the fact, is noted in the month it leaves.
    """
    left = found.where("was_held").select("line_id", F.col("old_month").alias("order_month"), F.lit("left").alias("state"))
    rows = mart.withColumn("state", F.lit("held")).unionByName(fresh.withColumn("state", F.lit("new"))).unionByName(left, allowMissingColumns=True)
    slices = rows.withColumn("slice", F.pmod(F.xxhash64("line_id"), F.lit(SLICES))).repartition("order_month", "slice")
    replaced = F.max(F.col("state") != "held").over(Window.partitionBy("order_month", "slice", "line_id"))
    return slices.withColumn("replaced", replaced).where("state = 'new' or not replaced").select(*mart.columns)


def line_outcomes(
    order_lines: DataFrame, sale_orders: DataFrame, web_sites: DataFrame, countries: DataFrame, listings: DataFrame,
    fx_rates: DataFrame, mart: DataFrame,
) -> DataFrame:
    """What became of every order line in a sales fact: (``line_id``, ``currency_code``, ``outcome``, ``source_local``, ``mart_local``).

    The outcome is the first that applies: ``no_order``, ``no_listing``,
    ``no_site``, ``no_country`` (a row that the line needs doesn't exist),
    ``no_rate`` (its site's currency has no rate on the order's day), ``missing``
    (not in the fact), ``repeated`` (there more than once), ``differs`` (with
    another subtotal), else ``loaded``.  Lines that only the fact has are
    ``unknown``.  Copies of an order line count once; the fact's rows all count.
    """
    lines = distinct_lines(order_lines, "listing_id", "subtotal_local")
    orders = sale_orders.select("order_id", "site_id", "currency_code", F.to_date("ordered_at").alias("order_date"), F.lit(True).alias("has_order"))
    offered = listings.select("listing_id", F.lit(True).alias("has_listing"))
    lands = countries.select("country_id", F.lit(True).alias("has_country"))
    sites = web_sites.select("site_id", "country_id", F.col("currency_code").alias("site_currency"), F.lit(True).alias("has_site"))
    placed = (lines.join(orders, "order_id", "left").join(offered, "listing_id", "left")
              .join(broadcast_if_small(sites.join(lands, "country_id", "left")), "site_id", "left"))
    rated = attach_rate_asof(placed, "site_currency", "order_date", fx_period_cleanup(fx_rates))
    fails = F.when(F.col("has_order").isNull(), "no_order")
    for name, column in (("no_listing", "has_listing"), ("no_site", "has_site"), ("no_country", "has_country"), ("no_rate", "rate")):
        fails = fails.when(F.col(column).isNull(), name)
    source = rated.select("line_id", "currency_code", "subtotal_local", fails.alias("fails"), F.lit(True).alias("known"))
    held = mart.groupBy("line_id").agg(F.count("*").alias("times"), F.sum("subtotal_local").alias("mart_local"))
    outcome = (F.when(F.col("known").isNull(), "unknown").when(F.col("fails").isNotNull(), F.col("fails"))
               .when(F.col("times").isNull(), "missing").when(F.col("times") > 1, "repeated")
               .when(~F.col("mart_local").eqNullSafe(F.col("subtotal_local")), "differs").otherwise("loaded"))
    local = {name: F.coalesce(F.col(c), F.lit(0)).cast(dec(26, 4)).alias(name)
             for name, c in (("source_local", "subtotal_local"), ("mart_local", "mart_local"))}
    return source.join(held, "line_id", "full").select("line_id", "currency_code", outcome.alias("outcome"), *local.values())


def outcome_totals(outcomes: DataFrame) -> DataFrame:
    """Lines and local amounts per order currency and outcome."""
    return outcomes.groupBy("currency_code", "outcome").agg(
        F.count("*").alias("lines"), *[F.sum(c).cast(dec(26, 4)).alias(c) for c in ("source_local", "mart_local")])
