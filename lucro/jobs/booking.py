"""Runnable booking jobs: offer listings, book orders, register imports.

Each keeps what it booked under a folder of its own.  A run appends all its
tables at once and leaves out what earlier runs booked, so it can be repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lucro.operators.numbering import next_id, number_rows
from lucro.plans import booking, imports, inventory
from lucro.plans.products import complete_crosswalk
from lucro.session import scratch_path
from lucro.sources import publish
from lucro.sources.tables import SCHEMAS, Tables

ORDER_SCHEMA = ("order_id long, status string, gross_total decimal(26,4), tax_total decimal(26,4), "
                "cost_total decimal(26,4), net_total decimal(26,4), courier_id long")
IMPORT_SCHEMA = ("import_id long, supplier_code string, customs_code string, fx_rate decimal(14,6), lots long, "
                 "goods_usd decimal(26,4), goods_local decimal(26,4), charges_local decimal(26,4), receipts long")


def build_listings(
    spark: SparkSession, data_dir: str, root: str | None = None,
    products: DataFrame | None = None, sites: DataFrame | None = None,
) -> DataFrame:
    """Offer the products (active ones by default) on the sites (active ones) and publish the merged listings.

    New listings get ids above the highest so far, and a retail product id of
    their product's own.  A later run starts from the listings published at
    ``root``.
    """
    root = root or scratch_path(spark, "listings")
    t = Tables(spark, data_dir)
    published = publish.read_published(spark, root, SCHEMAS["listings"])
    listings = t.listings if published is None else published
    offered = publish.staged(booking.offer_listings(
        t.base_products.where("active") if products is None else products,
        t.web_sites.where("status = 'activo'") if sites is None else sites, listings), "offered")
    names = offered.where("not created").select(
        F.col("existing_listing_id").alias("listing_id"), F.col("commercial_name").alias("_name"))
    kept = listings.join(names, "listing_id", "left").withColumn(
        "commercial_name", F.coalesce("_name", "commercial_name")).select(*listings.columns)
    created = number_rows(offered.where("created"), ["product_code", "site_id"], "listing_id", next_id(listings, "listing_id"))
    created = created.select(
        "listing_id", (next_id(listings, "retail_product_id") + F.col("product_id")).alias("retail_product_id"), "site_id",
        "brand_name", "commercial_name", "product_code", F.lit(True).alias("active"), F.current_timestamp().alias("created_at"))
    publish.publish(kept.unionByName(created), root)
    return offered.drop("product_id")


def complete_product_crosswalk(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Find supply products for listings without one and publish the completed listings.

    Listings for which none was found keep their code and are also written to
    ``root/_reports/<version>/without_product``.
    """
    root = root or scratch_path(spark, "listings")
    t = Tables(spark, data_dir)
    found = publish.staged(complete_crosswalk(t.listings, t.base_products), "crosswalk")
    matched = found.where("matched_by <> 'none'").select("listing_id", F.col("product_code").alias("_found"))
    completed = t.listings.join(matched, "listing_id", "left").withColumn("product_code", F.coalesce("_found", "product_code"))
    version = publish.new_version()
    publish.publish(completed.select(*t.listings.columns), root, version=version)
    left = t.listings.join(found.where("matched_by = 'none'"), "listing_id", "left_semi")
    left.write.parquet(os.path.join(root, "_reports", version, "without_product"))
    return found


def assign_courier(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """A courier and waybill for each order; orders left without one are written to ``without_courier``."""
    t = Tables(spark, data_dir)
    chosen = booking.assign_courier(t.sale_orders, t.web_sites, t.couriers)
    left = t.sale_orders.select("order_id", "site_id").join(chosen, "order_id", "left_anti")
    left.write.parquet(os.path.join(work_dir or scratch_path(spark, "couriers"), "without_courier"))
    return chosen


def book_orders(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Book the orders that can be booked; return them with those refused.

    Writes ``orders``, ``lines`` (with the price version charged), ``costs``,
    ``shipments`` and ``refused``, and a load-log row.
    """
    root = root or scratch_path(spark, "bookings")
    t = Tables(spark, data_dir)
    incoming = t.sale_orders.join(publish.read_runs(spark, root, "orders", ORDER_SCHEMA), "order_id", "left_anti")
    result = {}

    def book() -> int:
        lines = publish.staged(booking.price_order_lines(t.order_lines, incoming, t.price_history), "priced-lines")
        decided = publish.staged(
            booking.book_orders(incoming, lines, t.order_costs, t.web_sites, t.countries, t.couriers), "decided-orders")
        accepted = decided.where(F.col("status") == booking.BOOKED)
        result["refused"] = decided.where(F.col("status") != booking.BOOKED)
        couriers = booking.assign_courier(incoming, t.web_sites, t.couriers)
        publish.write_run(spark, {
            "orders": accepted, "refused": result["refused"],
            "lines": lines.join(accepted, "order_id", "left_semi"),
            "costs": t.order_costs.join(accepted, "order_id", "left_semi"),
            "shipments": couriers.join(accepted, "order_id", "left_semi"),
        }, root)
        return accepted.count()

    publish.audited(spark, os.path.join(root, "_load_log"), "booking", "orders", "book incoming orders", book)
    return publish.read_runs(spark, root, "orders", ORDER_SCHEMA).unionByName(result["refused"])


def register_imports(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Register imports whose currency has an open rate; return them with those refused.

    Writes ``imports``, ``lots``, ``lines`` and ``charges`` valued at that rate,
    the opening receipts for the stock ledger (``ledger``) and ``refused``, and a
    load-log row.
    """
    root = root or scratch_path(spark, "imports")
    t = Tables(spark, data_dir)
    done = publish.read_runs(spark, root, "imports", IMPORT_SCHEMA)
    lines = t.import_lines.join(done, "import_id", "left_anti")
    columns = ["movement_id", "lot_code", "movement_type"]
    ledger = t.stock_movements.select(*columns).unionByName(
        publish.read_runs(spark, root, "ledger", SCHEMAS["stock_movements"]).select(*columns))
    result = {}

    def register() -> int:
        missing = inventory.opening_receipts(lines, ledger)
        codes = imports.customs_code_matrix(t.countries, t.base_products)
        headers = publish.staged(imports.import_headers(lines, t.import_charges, t.fx_rates, codes, missing), "import-headers")
        accepted = headers.where("fx_rate is not null")
        result["refused"] = headers.where("fx_rate is null")
        rates = accepted.select("import_id", F.col("fx_rate").alias("_rate"))
        valued = lines.join(rates, "import_id").withColumn("fx_rate", F.col("_rate")).drop("_rate")
        amounts = imports.import_line_valuation(valued).drop("matches_stored", "lot_code")
        charged = t.import_charges.join(rates, "import_id").withColumn("fx_rate", F.col("_rate")).drop("_rate")
        receipts = number_rows(missing.join(valued, "lot_code", "left_semi"), ["lot_code"], "movement_id", next_id(ledger, "movement_id"))
        nothing = F.lit(None).cast("string")
        publish.write_run(spark, {
            "imports": accepted, "refused": result["refused"],
            "lots": valued.select("import_id", "lot_code", "product_code", "quantity", "lot_expires_on"),
            "lines": valued.drop("subtotal_usd", "unit_cost_local", "subtotal_local").join(amounts, "import_line_id"),
            "charges": imports.import_charge_amounts(charged),
            "ledger": receipts.withColumn("reference", nothing).withColumn("note", nothing).select(*SCHEMAS["stock_movements"].names),
        }, root)
        return accepted.count()

    publish.audited(spark, os.path.join(root, "_load_log"), "imports", "imports", "register imports", register)
    return publish.read_runs(spark, root, "imports", IMPORT_SCHEMA).unionByName(result["refused"])
