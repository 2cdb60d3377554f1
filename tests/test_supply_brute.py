"""Supply and report jobs without SQL oracles, against plain-Python versions."""

import os
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pandas as pd

from lucro.jobs import orders, sales, supply
from lucro.plans.orders import tracking_events
from lucro.sources.tables import Tables


def exact_round(x: Fraction, places: int) -> Decimal:
    """Round a fraction half away from zero to ``places`` decimals, exactly."""
    scale = 10**places
    n = abs(x) * scale
    r = int(n) + (1 if n - int(n) >= Fraction(1, 2) else 0)
    return (Decimal(r if x >= 0 else -r) / Decimal(scale)).quantize(Decimal(1).scaleb(-places))


def frac(v) -> Fraction:
    return Fraction(str(v))


def read(d, name):
    return pd.read_parquet(os.path.join(d, f"{name}.parquet"))


def test_import_cost_allocation(spark, sf_mid):
    lines = read(sf_mid, "import_lines")
    charges = read(sf_mid, "import_charges")
    totals = {}
    for c in charges.itertuples():
        if frac(c.fx_rate) != 0:
            totals[c.import_id] = totals.get(c.import_id, 0) + frac(c.local_amount) / frac(c.fx_rate)
    alloc, units = {}, {}
    for imp, g in lines.groupby("import_id"):
        s = sum(frac(v) for v in g["subtotal_usd"])
        for r in g.itertuples():
            share = totals.get(imp, 0) * (frac(r.subtotal_usd) / s if s != 0 else Fraction(1, len(g)))
            alloc[r.product_code] = alloc.get(r.product_code, 0) + share
            units[r.product_code] = units.get(r.product_code, 0) + frac(r.quantity)
    got = {r.product_code: r for r in supply.import_cost_allocation(spark, sf_mid).collect()}
    assert set(got) == set(alloc)
    for code, a in alloc.items():
        assert got[code].allocated_usd == exact_round(a, 4)
        if units[code]:
            assert got[code].import_cost_per_unit_usd == exact_round(a / units[code], 4)


def test_band_join_against_all_pairs(spark, sf_mid):
    imports = sorted(read(sf_mid, "import_lines")["import_id"].unique())
    products = read(sf_mid, "base_products")
    want = set()
    for i, imp in enumerate(imports, start=1):
        lo, hi = (i - 1) * 5 + 1, i * 5
        for p in products.itertuples():
            if lo <= p.product_id <= hi:
                want.add((int(imp), p.product_id))
    got = {(r.import_id, r.product_id) for r in supply.import_product_band_join(spark, sf_mid).collect()}
    assert got == want


def test_round_robin(spark, sf_mid):
    lines = read(sf_mid, "import_lines")
    imports = sorted(lines["import_id"].unique())
    members = sorted(lines["supplier_code"].unique())
    want = {int(imp): members[i % len(members)] for i, imp in enumerate(imports)}
    got = {r.import_id: r.supplier_code for r in supply.round_robin_assign(spark, sf_mid).collect()}
    assert got == want


def test_landed_cost_margin(spark, sf_mid):
    mart = sales.build_mart(Tables(spark, sf_mid))
    rows = mart.where("mapped").select("product_code", "quantity", "revenue_usd", "margin_usd").collect()
    per_unit = {r.product_code: r.import_cost_per_unit_usd for r in supply.import_cost_allocation(spark, sf_mid).collect()}
    rev, base, landed = {}, {}, {}
    for r in rows:
        c = r.product_code
        rev[c] = rev.get(c, 0) + frac(r.revenue_usd)
        base[c] = base.get(c, 0) + frac(r.margin_usd)
        landed[c] = landed.get(c, 0) + frac(r.margin_usd) - frac(r.quantity) * frac(per_unit.get(c) or 0)
    got = {r.product_code: r for r in supply.landed_cost_margin(spark, sf_mid).collect()}
    assert set(got) == set(rev)
    for c in rev:
        assert got[c].revenue_usd == exact_round(rev[c], 2)
        assert got[c].base_margin_usd == exact_round(base[c], 2)
        assert got[c].landed_margin_usd == exact_round(landed[c], 2)


def test_product_buy_vs_sell_means(spark, sf_mid):
    rows = sales.unify_sales_mart(spark, sf_mid).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.product_code, r.product_name, r.category), []).append(r)
    got = {(r.product_code, r.product_name, r.category): r for r in sales.product_buy_vs_sell(spark, sf_mid).collect()}
    assert set(got) == set(groups)
    for k, g in groups.items():
        cost = sum(frac(r.unit_cost_usd) for r in g) / len(g)
        prices = [frac(r.revenue_usd) / frac(r.quantity) for r in g if r.quantity != 0]
        assert got[k].avg_unit_cost_usd == exact_round(cost, 4)
        if prices:
            assert got[k].avg_unit_price_usd == exact_round(sum(prices) / len(prices), 4)


def test_margin_quantiles_within_one_percent_of_rank(spark, sf_mid):
    rows = sales.unify_sales_mart(spark, sf_mid).select("category", "margin_pct").toPandas()
    got = {r.category: r for r in sales.margin_pct_quantiles(spark, sf_mid).collect()}
    for cat, g in rows.groupby("category"):
        vals = sorted(g["margin_pct"])
        n = len(vals)
        assert got[cat].lines == n
        for p, v in ((0.25, got[cat].p25), (0.5, got[cat].p50), (0.75, got[cat].p75)):
            target = p * n
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n), (cat, p, v)


def test_approx_customers_within_five_percent(spark, sf_mid):
    orders_ = read(sf_mid, "sale_orders")
    sites = read(sf_mid, "web_sites")[["site_id", "brand_name"]]
    j = orders_.merge(sites, on="site_id")
    j["month"] = j["ordered_at"].dt.to_period("M").dt.to_timestamp().dt.date
    exact = j.groupby(["brand_name", "month"]).agg(orders=("order_id", "size"), customers=("customer_id", "nunique"))
    got = {(r.brand_name, r.month): r for r in sales.approx_customers_per_brand(spark, sf_mid).collect()}
    assert len(got) == len(exact)
    for (brand, month), e in exact.iterrows():
        g = got[(brand, month)]
        assert g.orders == e.orders
        assert abs(g.customers - e.customers) <= 0.05 * e.customers + 1


def test_attach_current_price(spark, sf_mid):
    lines = read(sf_mid, "order_lines").drop_duplicates("line_id")
    known = set(read(sf_mid, "listings")["listing_id"])
    prices = read(sf_mid, "price_history")
    current = {}
    for v in prices[prices["valid_to"].isna()].sort_values(["valid_from", "price_id"], ascending=[False, True]).itertuples():
        current.setdefault(v.listing_id, v.price)
    got = {r.line_id: r for r in orders.attach_current_price(spark, sf_mid).collect()}
    want = lines[lines["listing_id"].isin(known)]
    assert set(got) == set(want["line_id"])
    for r in want.itertuples():
        assert got[r.line_id].current_price == current.get(r.listing_id)


def test_tracking_follows_the_given_milestones(spark, sf_mid):
    """Milestones and states are made up for the test; one names an unknown state."""
    t = Tables(spark, sf_mid)
    milestones = spark.createDataFrame([("out", "dock", 0), ("in", None, 3), ("lost", "sea", 1)], "state_code string, place string, days int")
    states = spark.createDataFrame([(7, "out"), (8, "in"), (9, "unused")], "state_id long, state_code string")
    events = tracking_events(t.shipments, milestones, states, t.sale_orders, t.web_sites, t.countries).collect()
    created = {r.shipment_id: r.created_at.tz_localize(None) for r in read(sf_mid, "shipments").itertuples()}
    assert len(events) == 2 * len(created)
    for r in events:
        assert (r.state_id, r.state_code) in ((7, "out"), (8, "in")) and (r.state_id == 8 or r.place == "dock")
        assert (r.event_at - created[r.shipment_id]).days == (0 if r.state_id == 7 else 3)
