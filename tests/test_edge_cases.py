"""Edge cases on small rows built by the tests (all values made up)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lucro.plans import fx, quality, reports
from lucro.plans.quality import WIDTH_CHECKS
from lucro.sources.tables import SCHEMAS


def rates(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["fx_rates"])


def test_boundary_date_takes_later_period(spark):
    d = dt.date
    fx_rows = [
        (1, "USD", "COP", Decimal("4000.000000"), d(2025, 1, 1), d(2025, 2, 1), "bank"),
        (2, "USD", "COP", Decimal("4100.000000"), d(2025, 2, 1), None, "bank"),
        (3, "USD", "COP", Decimal("9999.000000"), d(2025, 2, 1), None, "bank"),  # same start, higher id loses
    ]
    periods = fx.fx_period_cleanup(rates(spark, fx_rows))
    orders = spark.createDataFrame([(10, "COP", d(2025, 2, 1)), (11, "COP", d(2025, 1, 31))], "order_id long, cur string, day date")
    got = {r.order_id: r.rate_id for r in fx.attach_rate_asof(orders, "cur", "day", periods).collect()}
    assert got == {10: 2, 11: 1}


def test_overlapping_period_is_clipped(spark):
    d = dt.date
    fx_rows = [
        (1, "USD", "PEN", Decimal("3.7"), d(2025, 1, 1), d(2025, 2, 10), "bank"),
        (2, "USD", "PEN", Decimal("3.8"), d(2025, 2, 1), None, "bank"),
    ]
    got = {r.rate_id: r.effective_to for r in fx.fx_period_cleanup(rates(spark, fx_rows)).collect()}
    assert got == {1: d(2025, 2, 1), 2: None}


def test_zero_revenue_ratio_is_null_and_first(spark):
    mart = spark.createDataFrame(
        [("AA", "A", Decimal("0"), Decimal("5")), ("BB", "B", Decimal("100"), Decimal("10"))],
        "country_code string, country_name string, revenue_usd decimal(16,4), logistics_usd decimal(16,4)",
    )
    rows = reports.logistics_efficiency(mart).collect()
    assert rows[0].country_code == "AA" and rows[0].logistics_pct is None
    assert rows[1].logistics_pct == Decimal("10.00")


def test_ratio_of_sums_and_mean_of_percents(spark):
    mart = spark.createDataFrame(
        [("c", "b", 1, "o1", Decimal("100"), Decimal("50"), Decimal("50"), Decimal("50.00"), Decimal("1")),
         ("c", "b", 1, "o2", Decimal("900"), Decimal("810"), Decimal("90"), Decimal("10.00"), Decimal("1"))],
        "category string, brand string, site_id long, order_code string, revenue_usd decimal(16,4), "
        "total_cost_usd decimal(16,4), margin_usd decimal(16,4), margin_pct decimal(8,2), quantity decimal(14,2)",
    )
    cat = reports.category_profitability(mart).first()
    brand = reports.brand_effectiveness(mart).first()
    assert cat.margin_pct == Decimal("14.00") and brand.avg_margin_pct == Decimal("30.00")


def test_json_shapes(spark):
    sites = spark.createDataFrame(
        [(1, "{}"), (2, "[1]"), (3, None), (4, '{"b": 1, "a": 2}'), (5, '{"tema": "cla')],  # made-up configs
        "site_id long, config_json string",
    )
    got = {r.site_id: (r.is_object, r["keys"]) for r in quality.site_config_json_check(sites).collect()}
    assert got == {1: (True, []), 2: (False, []), 3: (True, []), 4: (True, ["a", "b"]), 5: (False, [])}


def test_width_check_counts_characters(spark):
    products = spark.createDataFrame([("P" * 21, "ñ" * 160), ("P" * 20, "x")], "product_code string, product_name string")
    checks = [c for c in WIDTH_CHECKS if c[0] == "base_products"]
    got = {(r.column_name, r.width): (r.rows, r.max_length) for r in quality.check_widths({"base_products": products}, checks).collect()}
    assert got == {("product_code", 20): (1, 21)}


def test_site_config_build_round_trip(spark):
    sites = spark.createDataFrame([(1, 7, "COP", None)], "site_id long, country_id long, currency_code string, language_code string")
    countries = spark.createDataFrame([(7, "CO")], "country_id long, iso_code string")
    doc = quality.site_config_json_build(sites, countries).first().config
    parsed = spark.range(1).select(F.from_json(F.lit(doc), "pais string, moneda string, idioma string").alias("j")).first().j
    assert (parsed.pais, parsed.moneda, parsed.idioma) == ("CO", "COP", None) and '"idioma":null' in doc


def test_utc_wall_clock_ignores_session_zone_even_in_a_repeated_hour(spark):
    from lucro.functions.clock import utc_wall_clock

    # 2024-04-07 03:30 UTC is 23:30 in Santiago during the hour its clocks repeat.
    micros = int(dt.datetime(2024, 4, 7, 3, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    df = spark.createDataFrame([(micros,)], "m long").select(F.timestamp_micros("m").alias("at"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ["UTC", "America/Santiago", "Asia/Tokyo"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert df.select(utc_wall_clock("at").alias("w")).first().w == dt.datetime(2024, 4, 7, 3, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
