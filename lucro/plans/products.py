"""Product master lookups: unit cost from imports and the listing crosswalk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lucro.functions.money import dec, rounded, to_dec
from lucro.functions.text import CASE_AND_ACCENT_BLIND, norm
from lucro.operators.keys import first_per_key

UNMAPPED_NAME = "producto no mapeado"
UNMAPPED_CATEGORY = "sin categoria"


def product_master(base_products: DataFrame) -> DataFrame:
    """One row per ``product_code`` (lowest ``product_id`` if a code repeats),
    with the category normalised to trimmed lower case."""
    one = first_per_key(
        base_products.select("product_code", "product_id", "product_name", "category"),
        ["product_code"],
        ["product_id"],
    )
    return one.withColumn("category", norm("category"))


def import_totals(import_lines: DataFrame) -> DataFrame:
    """Per product code: import line count, unit and USD subtotal sums."""
    return import_lines.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("lots"),
        F.sum("quantity").alias("units"),
        F.sum("subtotal_usd").alias("goods_usd"),
    )


def exact_unit_cost(goods_usd, units):
    """``goods_usd / units`` with 18 fractional digits, NULL when units is 0."""
    return F.try_divide(to_dec(goods_usd, 22, 4), to_dec(units, 16, 2))


def product_unit_cost(import_lines: DataFrame, base_products: DataFrame) -> DataFrame:
    """USD unit cost per base product: sum of subtotals over sum of quantities.

    Products without import lines get lots 0, units 0 and cost 0; import lines
    of unknown products are ignored.
    """
    products = base_products.select("product_code").distinct()
    totals = import_totals(import_lines)
    joined = products.join(totals, "product_code", "left")
    return joined.select(
        "product_code",
        F.coalesce("lots", F.lit(0)).cast("long").alias("lots"),
        F.coalesce("units", F.lit(0)).cast(dec(24, 2)).alias("units"),
        rounded(F.coalesce(exact_unit_cost(F.col("goods_usd"), F.col("units")), F.lit(0)), 4, 16).alias("unit_cost_usd"),
    )


def listing_context(listings: DataFrame, base_products: DataFrame, import_lines: DataFrame) -> DataFrame:
    """Per listing: product name, category and the import sums behind its unit cost.

    A listing is mapped when its product code is not NULL and equals a
    product code exactly.  Unmapped listings take the default name and
    category and no cost.  ``goods_usd``/``units`` stay unrounded so the
    fact table can price goods exactly.
    """
    products = product_master(base_products).join(import_totals(import_lines), "product_code", "left")
    joined = listings.select("listing_id", "product_code", "commercial_name").join(
        products.withColumnRenamed("product_code", "_code"),
        F.col("product_code") == F.col("_code"),
        "left",
    )
    mapped = F.col("_code").isNotNull()
    return joined.select(
        "listing_id",
        "product_code",
        "commercial_name",
        F.when(mapped, F.col("product_name")).otherwise(F.lit(UNMAPPED_NAME)).alias("product_name"),
        F.when(mapped, F.col("category")).otherwise(F.lit(UNMAPPED_CATEGORY)).alias("category"),
        F.when(mapped, F.col("goods_usd")).alias("goods_usd"),
        F.when(mapped, F.col("units")).alias("units"),
        mapped.alias("mapped"),
    )


def listing_product_context(listings: DataFrame, base_products: DataFrame, import_lines: DataFrame) -> DataFrame:
    """Name, category and rounded USD unit cost per listing, with ``mapped`` flag."""
    ctx = listing_context(listings, base_products, import_lines)
    cost = F.coalesce(exact_unit_cost(F.col("goods_usd"), F.col("units")), F.lit(0))
    return ctx.select(
        "listing_id",
        "product_code",
        "product_name",
        "category",
        rounded(cost, 4, 16).alias("unit_cost_usd"),
        "mapped",
    )


def complete_crosswalk(listings: DataFrame, base_products: DataFrame) -> DataFrame:
    """A supply product for each listing whose own code is missing or unknown.

    It is the one that most listings of the same retail product carry, else most
    listings of the same name, compared without regard to case, accents and
    surrounding white space.  Of equally frequent codes the smallest counts.
    ``votes`` says how many listings agree; ``matched_by`` is ``product``,
    ``name`` or ``none``.
    """
    name = F.nullif(F.regexp_replace("commercial_name", r"(?U)^\s++|(?<!\s)\s++$", ""), F.lit(""))
    named = listings.select("listing_id", "retail_product_id", "product_code", F.collate(name, CASE_AND_ACCENT_BLIND).alias("name"))
    known = base_products.select("product_code").distinct()
    donors = named.join(known, "product_code", "left_semi")

    def favourite(group: str, prefix: str) -> DataFrame:
        votes = donors.where(F.col(group).isNotNull()).groupBy(group, "product_code").agg(F.count("*").alias("n"))
        return votes.groupBy(group).agg(F.min_by(F.struct("product_code", "n"), F.struct(-F.col("n"), "product_code")).alias(prefix))

    open_ones = named.join(known, "product_code", "left_anti").drop("product_code")
    found = open_ones.join(favourite("retail_product_id", "same"), "retail_product_id", "left").join(favourite("name", "alike"), "name", "left")
    chosen = F.coalesce("same", "alike")
    return found.select(
        "listing_id", chosen["product_code"].alias("product_code"),
        F.when(F.col("same").isNotNull(), "product").when(F.col("alike").isNotNull(), "name").otherwise("none").alias("matched_by"),
        F.coalesce(chosen["n"], F.lit(0)).cast("long").alias("votes"))
