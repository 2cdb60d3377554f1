"""Full-cost margins, cost of sales, restated rates, addresses, and values too large for the fact."""

import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lucro.jobs import costing, loads, sales, supply
from lucro.plans import costing as plans
from lucro.plans import costing_sql as sql
from lucro.sources.tables import SCHEMAS
from tests.oracle import assert_same_rows

CASES = [
    (costing.check_order_addresses, sql.CHECK_ORDER_ADDRESSES_SQL),
    (costing.fifo_cost_of_sales, sql.FIFO_COST_OF_SALES_SQL),
    (loads.fx_restatement, sql.FX_RESTATEMENT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_rows_equal_the_stated_sql(spark, data_root, job, query, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} next to the other folders")
    assert_same_rows(job(spark, path), path, query)


def test_corrections_that_leave_no_line_remove_all(spark, sf_small, tmp_path):
    """A copy of the tables in which each rate is corrected to a period that ended long ago."""
    for name in SCHEMAS:
        if name != "fx_rates":
            os.symlink(os.path.join(sf_small, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    rates = spark.read.parquet(os.path.join(sf_small, "fx_rates.parquet"))
    ended = rates.withColumn("rate_id", F.col("rate_id") + 100_000).withColumn("valid_to", F.date_add("valid_from", 0))
    rates.union(ended).write.parquet(str(tmp_path / "fx_rates.parquet"))
    changes = loads.fx_restatement(spark, str(tmp_path))
    assert changes.where("change <> 'removed'").isEmpty()
    assert changes.count() == sales.unify_sales_mart(spark, sf_small).count() > 0


def test_full_cost_adds_the_chosen_parts(spark):
    mart = spark.createDataFrame(
        [(1, "a", "P1", *map(Decimal, ("10", "18", "7", "2", "100", "60", "40", "40")))],
        "line_id long, order_code string, product_code string, quantity decimal(14,2), tax_local decimal(16,4), "
        "courier_local decimal(16,4), fx_rate decimal(16,6), revenue_usd decimal(16,4), total_cost_usd decimal(16,4), "
        "margin_usd decimal(16,4), margin_pct decimal(8,2)")
    charges = spark.createDataFrame([("P1", Decimal("0.25"))], "product_code string, import_cost_per_unit_usd decimal(16,4)")
    for chosen, extra in [((), "0"), (("tax",), "9"), (("courier", "import"), "6"), (plans.EXTRA_COSTS, "15")]:
        row = plans.full_cost_margin(mart, charges, chosen).first()
        assert row.extra_costs_usd == Decimal(extra)
        assert row.total_cost_usd == 60 + Decimal(extra) and row.margin_usd == row.margin_pct == 40 - Decimal(extra)
    with pytest.raises(ValueError):
        plans.full_cost_margin(mart, charges, ["rent"])


def test_oversized_values_are_reported_by_line(spark):
    rows = [
        (1, "fits", "100", "10", "5", "4", "2", "50", "10"),
        (2, "tiny revenue", "0.0100", "17131.50", "5", "1", "1", None, None),
        (3, "dear goods", "100", "10", "5", "1", "900000000000", "5000", "10"),
        (4, "courier", "100", "10", "1000000000000", "1", "1", None, None),
        (5, "no rate", "0.0100", "17131.50", "5", None, "1", None, None),
    ]
    lines = spark.createDataFrame(
        [(i, code, *[None if v is None else Decimal(v) for v in rest]) for i, code, *rest in rows],
        "line_id long, order_code string, subtotal_local decimal(16,4), cost_local decimal(16,4), courier_local decimal(38,4), "
        "rate decimal(14,6), quantity decimal(14,2), goods_usd decimal(26,4), units decimal(24,2)")
    got = {(r.line_id, r.column_name): r.value for r in plans.check_decimal_ranges(lines).collect()}
    assert got == {
        (2, "margin_pct"): Decimal("-171314900"),
        (3, "total_cost_usd"): Decimal("450000000000010"), (3, "margin_usd"): Decimal("-449999999999910"),
        (3, "margin_pct"): Decimal("-449999999999910"), (4, "courier_local"): Decimal("1000000000000"),
    }


def test_dashboard_describes_the_published_fact(spark, sf_small, tmp_path):
    root = str(tmp_path / "fact")
    got = {r.report: r for r in loads.dashboard_refresh(spark, sf_small, root).collect()}
    assert set(got) == set(loads.DASHBOARD)
    want = sales.country_margin(spark, sf_small)
    assert got["country_margin"].rows == want.count()
    assert got["country_margin"].revenue_usd == want.agg(F.sum("revenue_usd")).first()[0]
    # Reports over the published fact read no extract and give the same rows.
    published = sales.country_margin(spark, "/no/such/folder", mart_dir=root)
    assert sorted(published.collect()) == sorted(want.collect())
    assert all(root in f for f in published.inputFiles())


def test_full_cost_job_covers_every_line(spark, sf_small):
    costs = {r.product_code for r in supply.import_cost_allocation(spark, sf_small).collect()}
    rows = costing.full_cost_margin(spark, sf_small)
    assert costs and rows.count() == sales.unify_sales_mart(spark, sf_small).count()


def plain_consumption(folder):
    """Sales taking units from lots one after another."""
    lines, orders, listings, imports = (pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
                                        for name in ("order_lines", "sale_orders", "listings", "import_lines"))
    ordered, codes = {r["order_id"]: r["ordered_at"] for r in orders}, {r["listing_id"]: r["product_code"] for r in listings}
    lots = defaultdict(list)
    for r in sorted((r for r in imports if r["arrived_on"] and r["quantity"] > 0), key=lambda r: (r["arrived_on"], r["import_line_id"]), reverse=True):
        lots[r["product_code"]].append([r["quantity"], r["unit_cost_usd"]])
    once = {r["line_id"]: r for r in lines if r["quantity"] > 0 and r["order_id"] in ordered and codes.get(r["listing_id"]) is not None}
    for id, r in sorted(once.items(), key=lambda item: (ordered[item[1]["order_id"]], item[0])):
        code, open_units, cost = codes[r["listing_id"]], r["quantity"], Decimal(0)
        while open_units and lots[code]:
            taken = min(open_units, lots[code][-1][0])
            cost += taken * lots[code][-1][1]
            open_units -= taken
            lots[code][-1][0] -= taken
            if not lots[code][-1][0]:
                lots[code].pop()
        yield id, code, r["quantity"], r["quantity"] - open_units, cost.quantize(Decimal("0.0001"), ROUND_HALF_UP)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_oldest_lots_are_consumed_first(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    assert sorted(map(tuple, costing.fifo_cost_of_sales(spark, path).collect())) == sorted(plain_consumption(path))
