"""Booking jobs equal their stated SQL, and a repeated run books nothing twice."""

import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from lucro.jobs import booking
from lucro.plans import booking_sql as sql
from lucro.sources import publish
from lucro.sources.tables import SCHEMAS
from tests.oracle import assert_same_rows

CASES = [
    (booking.build_listings, sql.BUILD_LISTINGS_SQL),
    (booking.assign_courier, sql.ASSIGN_COURIER_SQL),
    (booking.book_orders, sql.BOOK_ORDERS_SQL),
    (booking.register_imports, sql.REGISTER_IMPORTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_rows_equal_the_stated_sql(spark, data_root, job, query, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} next to the other folders")
    assert_same_rows(job(spark, path), path, query)


@pytest.mark.parametrize("job,table,key", [
    (booking.book_orders, "orders", "order_id"), (booking.register_imports, "imports", "import_id")])
def test_a_repeated_run_books_nothing_twice(spark, sf_mid, tmp_path, job, table, key):
    root = str(tmp_path / "booked")
    first = sorted(job(spark, sf_mid, root).collect(), key=lambda r: r[key])
    assert first == sorted(job(spark, sf_mid, root).collect(), key=lambda r: r[key])
    if table == "imports":
        ledger = publish.read_runs(spark, root, "ledger", SCHEMAS["stock_movements"])
        assert ledger.count() == ledger.select("lot_code").distinct().count() == sum(r.receipts for r in first) > 0


def test_offering_again_creates_no_listing(spark, sf_small, tmp_path):
    root = str(tmp_path / "listings")
    created = booking.build_listings(spark, sf_small, root).where("created").count()
    merged = publish.read_published(spark, root, SCHEMAS["listings"])
    before = spark.read.parquet(os.path.join(sf_small, "listings.parquet"))
    assert created > 0 and merged.count() == before.count() + created == merged.select("listing_id").distinct().count()
    assert booking.build_listings(spark, sf_small, root).where("created").isEmpty()


def plain_bookings(folder):
    """The rules of booking, one order at a time."""
    tables = {name: pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist() for name in (
        "sale_orders", "order_lines", "order_costs", "price_history", "web_sites", "countries", "couriers")}
    sites, lands = ({r[key]: r for r in tables[name]} for name, key in (("web_sites", "site_id"), ("countries", "country_id")))
    lines, costs, prices, couriers = defaultdict(dict), defaultdict(Decimal), defaultdict(list), defaultdict(list)
    for r in tables["order_lines"]:
        lines[r["order_id"]][r["line_id"]] = r
    for r in tables["order_costs"]:
        if r["cost_type"].strip().lower() in ("envío", "permiso sanitario"):
            costs[r["order_id"]] += r["amount"]
    for r in tables["price_history"]:
        prices[r["listing_id"]].append(r)
    for r in tables["couriers"]:
        if r["active"]:
            couriers[r["country_id"]].append(r["courier_id"])

    def price(listing, day):
        held = [r for r in prices[listing] if r["valid_from"] <= day and (r["valid_to"] is None or day < r["valid_to"])]
        return min(held, key=lambda r: (-r["valid_from"].toordinal(), r["price_id"]))["price"] if held else None

    def refusal(order, land, own, found):
        if land is None:
            return "unknown_site"
        if not own:
            return "no_lines"
        if any(r["quantity"] <= 0 for r in own):
            return "bad_quantity"
        if None in found:
            return "no_price"
        return None if couriers[land["country_id"]] else "no_courier"

    for order in tables["sale_orders"]:
        id, site = order["order_id"], sites.get(order["site_id"])
        land, own = site and lands.get(site["country_id"]), list(lines[id].values())
        found = [price(r["listing_id"], order["ordered_at"].date()) for r in own]
        refused = refusal(order, land, own, found)
        if refused:
            yield id, refused, None, None, None, None, None
            continue
        gross = sum(r["quantity"] * p for r, p in zip(own, found))
        tax = gross * land["tax_rate"]
        totals = [x.quantize(Decimal("0.0001"), ROUND_HALF_UP) for x in (gross, tax, costs[id], gross + tax + costs[id])]
        yield id, "booked", *totals, min(couriers[land["country_id"]])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bookings_follow_the_rules_order_by_order(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert sorted(map(tuple, booking.book_orders(spark, path).collect())) == sorted(plain_bookings(path))
