"""Accounting jobs and the product crosswalk against plain-Python versions."""

import os
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from lucro.jobs import accounts, booking
from lucro.plans.accounts import month_ends
from lucro.plans.products import complete_crosswalk


def places(value, digits: int) -> Decimal:
    """Round half away from zero, exactly."""
    value = Fraction(value)
    size = int(abs(value) * 10**digits + Fraction(1, 2))
    return Decimal(size if value >= 0 else -size).scaleb(-digits)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(data_root, request):
    path = os.path.join(data_root, request.param)
    return path if os.path.isdir(path) else pytest.skip(f"no {request.param} next to the other folders")


def rows(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def plain(text):
    return (text or "").strip(" ").lower()


def moves_of(folder):
    return {m["movement_id"]: m for m in rows(folder, "stock_movements")}.values()


def lots_of(folder):
    lots = {}
    for line in sorted(rows(folder, "import_lines"), key=lambda r: r["import_line_id"]):
        lots.setdefault(line["lot_code"], []).append(line)
    return lots


def test_month_end_stock_value(spark, folder):
    lots, ends = lots_of(folder), month_ends(2024, 2025)
    by_lot = defaultdict(list)
    for m in moves_of(folder):
        if m["lot_code"] in lots:
            by_lot[m["lot_code"]].append((m["moved_at"].date(), -m["quantity"] if plain(m["movement_type"]) == "salida" else m["quantity"]))
    want = defaultdict(lambda: [0, 0, 0])
    for lot, moves in by_lot.items():
        for end in ends:
            held = [q for day, q in moves if day <= end]
            if held:
                total, first = sum(held), lots[lot][0]
                cell = want[end, first["product_code"]]
                cell[0] += max(total, 0)
                cell[1] += max(-total, 0)
                cell[2] += max(total, 0) * first["unit_cost_usd"]
    got = {(r.month_end, r.product_code): (r.units, r.overdrawn_units, r.value_usd) for r in accounts.month_end_stock_value(spark, folder).collect()}
    assert got == {k: (units, over, places(value, 2)) for k, (units, over, value) in want.items()}


def test_import_receipt_match(spark, folder):
    received = Counter()
    for m in moves_of(folder):
        if plain(m["movement_type"]) == "entrada" and plain(m["origin"]) == "importacion" and m["quantity"] > 0:
            received[m["lot_code"]] += m["quantity"]
    want = {}
    for lot, lines in lots_of(folder).items():
        ordered, got = sum(x["quantity"] for x in lines), received[lot]
        arrived = any(x["arrived_on"] for x in lines)
        status = ("missing" if got == 0 else "short" if got < ordered else "over" if got > ordered else "matched") if arrived else \
            "early" if got else "awaited"
        want[lot] = (lines[0]["supplier_code"], ordered, got, got - ordered, places((got - ordered) * lines[0]["unit_cost_usd"], 4), status)
    assert {r[0]: tuple(r[1:]) for r in accounts.import_receipt_match(spark, folder).collect()} == want


def test_sales_tax_return(spark, folder):
    sites = {s["site_id"]: s["country_id"] for s in rows(folder, "web_sites")}
    countries = {c["country_id"]: c for c in rows(folder, "countries")}
    want = defaultdict(lambda: [0, 0, 0, 0])
    for o in rows(folder, "sale_orders"):
        country = countries.get(sites.get(o["site_id"]))
        if country and plain(o["status_code"]) not in ("cancelada", "devuelta"):
            due = places(Fraction(o["gross_total"]) * Fraction(country["tax_rate"]), 4)
            cell = want[country["iso_code"], o["currency_code"], o["ordered_at"].date().replace(day=1)]
            for k, value in enumerate((1, o["gross_total"], o["tax_total"], due)):
                cell[k] += value
    got = {tuple(r[:3]): tuple(r[3:]) for r in accounts.sales_tax_return(spark, folder).collect()}
    assert got == {k: (n, taxable, charged, due, charged - due) for k, (n, taxable, charged, due) in want.items()}


def test_list_price_margin(spark, folder):
    rates, prices, costs = {}, {}, defaultdict(lambda: [0, 0])
    for r in sorted(rows(folder, "fx_rates"), key=lambda r: (r["valid_from"], -r["rate_id"])):
        if r["valid_to"] is None:
            rates[r["quote_currency"]] = r["rate"]
    for p in sorted(rows(folder, "price_history"), key=lambda p: (p["valid_from"], -p["price_id"])):
        if p["valid_to"] is None:
            prices[p["listing_id"]] = p
    products = {p["product_code"] for p in rows(folder, "base_products")}
    for line in rows(folder, "import_lines"):
        costs[line["product_code"]][0] += line["subtotal_usd"]
        costs[line["product_code"]][1] += line["quantity"]
    got = {r.listing_id: r for r in accounts.list_price_margin(spark, folder).collect()}
    active = [x for x in rows(folder, "listings") if x["active"]]
    assert set(got) == {x["listing_id"] for x in active}
    for x in active:
        r, price = got[x["listing_id"]], prices.get(x["listing_id"])
        rate = rates.get(price["currency_code"]) if price else None
        usd = Fraction(price["price"]) / Fraction(rate) if rate and rate > 0 else None
        known = x["product_code"] in products and x["product_code"] in costs
        cost = places(Fraction(costs[x["product_code"]][0]) / Fraction(costs[x["product_code"]][1]), 4) if known else None
        both = usd is not None and cost is not None
        margin = usd - Fraction(cost) if both else None
        assert (r.list_price, r.price_usd, r.unit_cost_usd) == (price and price["price"], None if usd is None else places(usd, 4), cost)
        assert (r.margin_usd, r.at_loss) == ((places(margin, 4), margin < 0) if both else (None, None))
        assert r.margin_pct == (places(100 * margin / usd, 2) if both and usd else None)


def blind(text):
    text = unicodedata.normalize("NFD", (text or "").strip()).casefold()
    return "".join(c for c in text if not unicodedata.combining(c))


def plain_crosswalk(listings, codes):
    votes = {"product": defaultdict(Counter), "name": defaultdict(Counter)}
    for x in listings:
        if x["product_code"] in codes:
            votes["product"][x["retail_product_id"]][x["product_code"]] += 1
            votes["name"][blind(x["commercial_name"])][x["product_code"]] += 1
    want = {}
    for x in listings:
        if x["product_code"] not in codes:
            want[x["listing_id"]] = (None, "none", 0)
            for by, key in (("name", blind(x["commercial_name"])), ("product", x["retail_product_id"])):
                if key != "" and votes[by].get(key):
                    n, code = min((-n, code) for code, n in votes[by][key].items())
                    want[x["listing_id"]] = (code, by, -n)
    return want


def test_crosswalk_is_completed(spark, folder, tmp_path):
    listings, codes = rows(folder, "listings"), {p["product_code"] for p in rows(folder, "base_products")}
    found = {r[0]: tuple(r[1:]) for r in booking.complete_product_crosswalk(spark, folder, str(tmp_path)).collect()}
    assert found == plain_crosswalk(listings, codes)


def test_names_match_without_case_and_accents(spark):
    names = ["Piña Colada", " PINA colada\t", "piña colada", "otra", "", None, "  "]
    listings = [{"listing_id": i, "retail_product_id": i, "product_code": "P1" if i == 0 else "P2" if i == 4 else None, "commercial_name": n}
                for i, n in enumerate(names)]
    frame = spark.createDataFrame(listings, "listing_id long, retail_product_id long, product_code string, commercial_name string")
    found = complete_crosswalk(frame, spark.createDataFrame([("P1",), ("P2",)], "product_code string"))
    assert {r.listing_id: r.product_code for r in found.collect()} == {1: "P1", 2: "P1", 3: None, 5: None, 6: None}
