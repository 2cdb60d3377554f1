"""Runnable supply-side jobs: rates, products, imports and stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lucro.functions.money import rounded
from lucro.functions.text import norm
from lucro.plans import fx, imports, inventory, products
from lucro.sources.tables import Tables
from lucro.jobs.sales import sales_fact


def fx_period_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.fx_period_cleanup(Tables(spark, data_dir).fx_rates)


def fx_rate_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period-over-period change of each currency's USD rate, flagging moves of 5% or more."""
    return fx.fx_rate_moves(Tables(spark, data_dir).fx_rates)


def current_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.current_fx_rates(Tables(spark, data_dir).fx_rates)


def order_fx_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return fx.order_fx_asof(t.sale_orders, t.web_sites, t.fx_rates)


def fx_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return fx.fx_coverage_gaps(t.sale_orders, t.web_sites, t.fx_rates)


def import_current_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return fx.import_current_fx(t.import_lines, t.fx_rates)


def product_unit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return products.product_unit_cost(t.import_lines, t.base_products)


def listing_product_context(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return products.listing_product_context(t.listings, t.base_products, t.import_lines)


# Usage type of each product category; anything else is 'mixto'.
CATEGORY_USAGE = {
    "suplementos": "consumo",
    "infusiones": "consumo",
    "snacks funcionales": "consumo",
    "aceites esenciales": "tópico",
    "cuidado de la piel": "tópico",
    "cuidado capilar": "tópico",
    "bienestar íntimo": "tópico",
    "aromaterapia": "ambiental",
}
DEFAULT_USAGE = "mixto"


def category_usage_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage type from the normalised category, against the stored one."""
    bp = Tables(spark, data_dir).base_products
    mapping = F.create_map(*[F.lit(x) for kv in CATEGORY_USAGE.items() for x in kv])
    cat = norm("category")
    usage = F.coalesce(F.element_at(mapping, cat), F.lit(DEFAULT_USAGE))
    return bp.select(
        "product_code", cat.alias("category"), usage.alias("usage"),
        F.col("usage_type").eqNullSafe(usage).alias("agrees"),
    )


def import_line_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    return imports.import_line_valuation(Tables(spark, data_dir).import_lines)


def import_charge_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return imports.import_charge_amounts(Tables(spark, data_dir).import_charges)


def import_cost_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return imports.import_cost_allocation(t.import_charges, t.import_lines)


def supplier_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return imports.supplier_spend(t.import_lines, t.import_charges)


def import_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return imports.import_lead_time(Tables(spark, data_dir).import_lines)


def customs_code_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return imports.customs_code_matrix(t.countries, t.base_products)


def assign_customs_code(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return imports.assign_customs_code(t.import_lines, imports.customs_code_matrix(t.countries, t.base_products))


def import_product_band_join(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return imports.import_product_band_join(t.import_lines, t.base_products)


def round_robin_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppliers assigned to imports in rotation (import order by id, suppliers by code)."""
    il = Tables(spark, data_dir).import_lines
    return imports.round_robin_assign(il, "import_id", il, "supplier_code")


def landed_cost_margin(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Per mapped product: revenue, margin as stored and margin after import charges."""
    t = Tables(spark, data_dir)
    mart = sales_fact(spark, data_dir, mart_dir).where(F.col("mapped"))
    per_unit = imports.import_cost_allocation(t.import_charges, t.import_lines).select(
        "product_code", "import_cost_per_unit_usd"
    )
    joined = mart.join(per_unit, "product_code", "left")
    landed = F.col("margin_usd") - F.col("quantity") * F.coalesce(F.col("import_cost_per_unit_usd"), F.lit(0))
    g = joined.groupBy("product_code").agg(
        F.sum("revenue_usd").alias("_rev"), F.sum("margin_usd").alias("_base"), F.sum(landed).alias("_landed")
    )
    return g.select(
        "product_code",
        rounded(F.col("_rev"), 2, 26).alias("revenue_usd"),
        rounded(F.col("_base"), 2, 26).alias("base_margin_usd"),
        rounded(F.col("_landed"), 2, 26).alias("landed_margin_usd"),
    )


def stock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inventory.stock_balance(t.import_lines, t.stock_movements)


def stock_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inventory.stock_by_product(t.import_lines, t.stock_movements, t.base_products)


def lot_expiry_watch(spark: SparkSession, data_dir: str, as_of: str = "2025-12-31", days: int = 90) -> DataFrame:
    t = Tables(spark, data_dir)
    return inventory.lot_expiry_watch(t.import_lines, t.stock_movements, as_of, days)


def movement_type_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.movement_type_recode(Tables(spark, data_dir).stock_movements)


def movements_with_known_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inventory.movements_with_known_lot(t.stock_movements, t.import_lines)


def resolve_lot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inventory.resolve_lot_ids(t.stock_movements, t.import_lines)


def opening_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inventory.opening_receipts(t.import_lines, t.stock_movements)


def stock_posting_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inventory.stock_posting_batch(t.import_lines, t.stock_movements)


def product_sales_vs_stock(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Units sold per product against units received and on hand."""
    t = Tables(spark, data_dir)
    sold = sales_fact(spark, data_dir, mart_dir).groupBy("product_code").agg(F.sum("quantity").alias("_sold"))
    stock = inventory.stock_by_product(t.import_lines, t.stock_movements, t.base_products)
    joined = stock.join(sold, "product_code", "left")
    units = F.coalesce(F.col("_sold"), F.lit(0)).cast("decimal(24,2)")
    return joined.select(
        "product_code", units.alias("units_sold"), "received", "on_hand", (units > F.col("received")).alias("oversold")
    )


def stock_days_of_cover(spark: SparkSession, data_dir: str, days: int = 90, mart_dir: str | None = None) -> DataFrame:
    """Units on hand per product against its selling rate over the last 90 days of sales."""
    t = Tables(spark, data_dir)
    stock = inventory.stock_by_product(t.import_lines, t.stock_movements, t.base_products)
    return inventory.days_of_cover(sales_fact(spark, data_dir, mart_dir), stock, days)


def supplier_cost_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted USD unit cost per product, supplier and import month, with its change."""
    return imports.supplier_cost_drift(Tables(spark, data_dir).import_lines)
