"""The published fact after batches of changes, and its lines accounted for."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lucro.jobs import loads
from lucro.jobs.sales import read_mart
from lucro.plans import changes
from lucro.plans.sales import MART_COLUMNS, unify_sales
from lucro.sources import publish
from lucro.sources.tables import Tables


def rows_of(df):
    return sorted(map(tuple, df.select(*MART_COLUMNS).collect()))


def built_anew(t, lines, orders):
    return rows_of(unify_sales(
        changes.with_changes(t.order_lines, lines, "line_id"), changes.with_changes(t.sale_orders, orders, "order_id"),
        t.web_sites, t.countries, t.listings, t.shipments, t.fx_rates, t.base_products, t.import_lines))


def months_of(root, version):
    folder = os.path.join(publish.version_path(root, version), "has_rate=true")
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


@pytest.mark.parametrize("most_versions", [16, 2])
def test_batches_lead_to_the_fact_built_anew(spark, sf_small, tmp_path, monkeypatch, most_versions):
    monkeypatch.setattr(publish, "MOST_VERSIONS_READ", most_versions)
    t, root, log = Tables(spark, sf_small), str(tmp_path / "fact"), str(tmp_path / "log")
    loads.load_mart(spark, sf_small, root, log)
    whole = months_of(root, publish.current_version(spark, root))
    first = read_mart(spark, root).orderBy("order_date", "line_id").first()
    last = read_mart(spark, root).orderBy(F.desc("order_date"), "line_id").first()
    kept = F.lit(False).alias("deleted")

    # A corrected header reaches all lines of its order, and no other month is written.
    no_lines = t.order_lines.limit(0).select("*", kept)
    dearer = t.sale_orders.where(F.col("order_id") == first.order_id).withColumn("cost_total", F.lit(7).cast("decimal(16,4)")).select("*", kept)
    found = loads.apply_changes(t, root, log, no_lines, dearer).collect()
    assert {r.line_id for r in found} == {r.line_id for r in t.order_lines.where(F.col("order_id") == first.order_id).collect()}
    assert {r.change for r in found} == {"changed"}
    version = publish.current_version(spark, root)
    assert months_of(root, version) == {f"order_month={first.order_date.replace(day=1)}"} != whole
    assert rows_of(read_mart(spark, root)) == built_anew(t, no_lines, dearer)

    # The same batch again changes nothing and publishes nothing.
    assert loads.apply_changes(t, root, log, no_lines, dearer).count() == 0
    assert publish.current_version(spark, root) == version

    # A deleted order takes its lines along; a line made up for the test joins another order.
    deleted = t.sale_orders.where(F.col("order_id") == last.order_id).select("*", F.lit(True).alias("deleted")).union(dearer)
    new = t.order_lines.where(F.col("line_id") == first.line_id).withColumn("line_id", F.lit(10**9)).select("*", kept)
    found = {r.line_id: r.change for r in loads.apply_changes(t, root, log, new.union(new), deleted).collect()}
    assert found.pop(10**9) == "added" and set(found.values()) == {"removed"} and last.line_id in found
    assert rows_of(read_mart(spark, root)) == built_anew(t, new, deleted)
    steps = publish.read_log(spark, log).where("step = 'apply changed orders'").collect()
    assert sorted(r.rows_affected for r in steps)[0] == 0 and {r.status for r in steps} == {"ok"}


def test_the_fact_is_moved_once_to_replace_lines(spark):
    """Line 1 stays, 2 is altered, 3 is removed, 4 goes to another month, 5 comes."""
    mart, fresh = (spark.createDataFrame(rows, "line_id long, order_month string, v string") for rows in (
        [(i, "May", "old") for i in (1, 2, 3, 4)], [(2, "May", "new"), (4, "June", "new"), (5, "June", "new")]))
    found = spark.createDataFrame([(2, True, "May"), (3, True, "May"), (4, True, "May"), (5, False, None)], "line_id long, was_held boolean, old_month string")
    after = changes.with_fresh_lines(mart, found, fresh)
    assert sorted(map(tuple, after.collect())) == [(1, "May", "old"), (2, "May", "new"), (4, "June", "new"), (5, "June", "new")]
    assert changes.with_fresh_lines(mart, found, fresh)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_a_failed_batch_leaves_the_fact_readable(spark, sf_small, tmp_path, monkeypatch):
    t, root, log = Tables(spark, sf_small), str(tmp_path / "fact"), str(tmp_path / "log")
    loads.load_mart(spark, sf_small, root, log)
    before = rows_of(read_mart(spark, root))
    broken = t.order_lines.select("*", F.lit(False).alias("deleted")).withColumn(
        "quantity", F.expr("CAST(raise_error('lost connection') AS decimal(14,2))"))
    with pytest.raises(Exception, match="lost connection"):
        loads.apply_changes(t, root, log, broken, t.sale_orders.limit(0).select("*", F.lit(False).alias("deleted")))
    assert rows_of(read_mart(spark, root)) == before
    assert publish.read_log(spark, log).where("status = 'error'").count() == 1


def test_every_line_gets_its_first_outcome(spark):
    # Made up for the test: line 1 is loaded, each other line has one fault, line 9 two of them.
    lines = [(1, 1, 1), (2, 99, 1), (3, 1, 99), (4, 2, 1), (5, 3, 1), (6, 4, 1), (7, 1, 1), (8, 1, 1), (9, 99, 99), (10, 1, 1), (1, 1, 1)]
    order_lines = spark.createDataFrame([(a, b, c, Decimal(5)) for a, b, c in lines],
                                        "line_id long, order_id long, listing_id long, subtotal_local decimal(16,4)")
    orders = spark.createDataFrame([(1, 1, "CLP"), (2, 99, "CLP"), (3, 2, "CLP"), (4, 3, "XXX")], "order_id long, site_id long, currency_code string") \
        .withColumn("ordered_at", F.lit("2025-03-01 10:00:00").cast("timestamp_ntz"))
    sites = spark.createDataFrame([(1, 1, "CLP"), (2, 99, "CLP"), (3, 1, "XXX")], "site_id long, country_id long, currency_code string")
    rates = spark.createDataFrame([(1, "CLP", Decimal(900))], "rate_id long, quote_currency string, rate decimal(14,6)") \
        .withColumns({"valid_from": F.lit("2025-01-01").cast("date"), "valid_to": F.lit(None).cast("date")})
    mart = spark.createDataFrame([(1, Decimal(5)), (7, Decimal(5)), (7, Decimal(5)), (8, Decimal(4)), (77, Decimal(3))],
                                 "line_id long, subtotal_local decimal(16,4)")
    found = changes.line_outcomes(order_lines, orders, sites, spark.createDataFrame([(1,)], "country_id long"),
                                  spark.createDataFrame([(1,)], "listing_id long"), rates, mart)
    assert {r.line_id: r.outcome for r in found.collect()} == {
        1: "loaded", 2: "no_order", 3: "no_listing", 4: "no_site", 5: "no_country", 6: "no_rate", 7: "repeated", 8: "differs",
        9: "no_order", 10: "missing", 77: "unknown"}
    totals = {(r.currency_code, r.outcome): (r.lines, r.source_local, r.mart_local) for r in changes.outcome_totals(found).collect()}
    assert totals["CLP", "repeated"] == (1, 5, 10) and totals[None, "no_order"] == (2, 10, 0) and totals[None, "unknown"] == (1, 0, 3)
