"""Table operators on small rows built by the tests (made-up values)."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lucro.jobs import loads, sales, streams
from lucro.operators import merge
from lucro.operators.keys import first_per_key
from lucro.operators.numbering import number_rows
from lucro.plans import reports, sales_sql
from lucro.plans.inventory import resolve_lot_ids
from lucro.plans.sales import line_money
from lucro.sources import publish
from tests.oracle import assert_same_rows

AS_OF = dt.datetime(2026, 1, 1)


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 5000, 1, 13).select((F.col("id") * 7 % 5003).alias("k"))
    got = [(r.k, r.n) for r in number_rows(df, ["k"], "n").collect()]
    want = [(k, i + 1) for i, k in enumerate(sorted(r.k for r in df.collect()))]
    assert sorted(got) == want


def test_first_per_key_hot_key(spark):
    # One key holds most rows; the lowest order value must win.
    rows = [("hot", i, f"v{i}") for i in range(2000, 0, -1)] + [("cold", 5, "c5"), ("cold", 3, "c3")]
    df = spark.createDataFrame(rows, "k string, o long, v string").repartition(7)
    got = {r.k: (r.o, r.v) for r in first_per_key(df, ["k"], ["o"]).collect()}
    assert got == {"hot": (1, "v1"), "cold": (3, "c3")}


def test_upsert_sets_null_keeps_id_and_created(spark):
    target = spark.createDataFrame(
        [(1, "A", "uno", "x", AS_OF - dt.timedelta(days=9), None), (2, "B", "dos", "y", AS_OF - dt.timedelta(days=9), None)],
        "id long, code string, name string, note string, created_at timestamp, modified_at timestamp",
    )
    source = spark.createDataFrame(
        [("A", None, "x", 10), ("B", "dos", "y", 11), ("C", "tres", "z", 12), ("C", "TRES", "z", 13)],
        "code string, name string, note string, seq long",
    )
    out = merge.upsert(
        target, source, ["code"], ["name", "note"], source_order=["seq"], id_col="id", modified_col="modified_at", as_of=F.lit(AS_OF).cast("timestamp"),
    )
    rows = {r.code: r for r in out.collect()}
    assert rows["A"].id == 1 and rows["A"].name is None and rows["A"].modified_at == AS_OF
    assert rows["A"].created_at == AS_OF - dt.timedelta(days=9)
    assert rows["B"].modified_at is None
    assert rows["C"].id == 3 and rows["C"].name == "TRES"


def test_upsert_last_source_row_wins(spark):
    target = spark.createDataFrame([(1, "A", "uno")], "id long, code string, name string")
    source = spark.createDataFrame([("A", "first", 1), ("A", "last", 2)], "code string, name string, seq long")
    out = merge.upsert(target, source, ["code"], ["name"], id_col="id", source_order=["seq"])
    assert [(r.id, r.name) for r in out.collect()] == [(1, "last")]


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(1, "A", "uno")], "id long, code string, name string")
    source = spark.createDataFrame([("A", "one"), ("B", "two")], "code string, name string")
    once = merge.upsert(target, source, ["code"], ["name"], id_col="id")
    twice = merge.upsert(once, source, ["code"], ["name"], id_col="id")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_insert_if_absent_keeps_existing(spark):
    target = spark.createDataFrame([(1, "A", "old")], "id long, code string, name string")
    source = spark.createDataFrame([(7, "A", "new"), (5, "B", "b5"), (4, "B", "b4")], "id long, code string, name string")
    out = {r.code: (r.id, r.name) for r in merge.insert_if_absent(target, source, ["code"], ["id"]).collect()}
    assert out == {"A": (1, "old"), "B": (4, "b4")}


def test_get_or_create(spark):
    dim = spark.createDataFrame([("b", 1), ("d", 2)], "name string, id long")
    names = spark.createDataFrame([("a",), ("b",), ("c",), ("c",)], "name string")
    out = {r.name: (r.id, r.created) for r in merge.get_or_create(dim, names, "name", "id").collect()}
    assert out == {"a": (3, True), "b": (1, False), "c": (4, True)}


def test_touch_audit_columns(spark):
    old = spark.createDataFrame([(1, "x", AS_OF), (2, None, AS_OF)], "k long, v string, created_at timestamp")
    new = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "k long, v string")
    later = AS_OF + dt.timedelta(days=1)
    out = {r.k: r for r in merge.touch_audit_columns(old, new, "k", ["v"], F.lit(later).cast("timestamp")).collect()}
    assert (out[1].changed, out[1].modified_at) == (False, None)
    assert (out[2].changed, out[2].modified_at, out[2].created_at) == (True, later, AS_OF)
    assert (out[3].changed, out[3].created_at) == (False, later)


def _money(spark, subtotal, costs, qty, rate, goods, units):
    df = spark.createDataFrame(
        [(Decimal(subtotal), Decimal(costs), Decimal(qty), Decimal(rate), goods and Decimal(goods), units and Decimal(units))],
        "s decimal(16,4), c decimal(16,4), q decimal(14,2), r decimal(14,6), g decimal(26,4), u decimal(24,2)",
    )
    m = line_money(F.col("s"), F.col("c"), F.col("q"), F.col("r"), F.col("g"), F.col("u"))
    return df.select(*m.values()).first()


def test_line_money_rounds_once(spark):
    # 12.34495...% must round to 12.34, not 12.35 through an intermediate rounding.
    row = _money(spark, "10000", "8765.5040", "1", "1", None, None)
    assert row.margin_pct == Decimal("12.34")


def test_line_money_zero_rate(spark):
    row = _money(spark, "30", "10", "3", "0", "6", "3")
    assert row.revenue_usd == 0 and row.logistics_usd == 0
    assert row.total_cost_usd == Decimal("6.0000") and row.margin_usd == Decimal("-6.0000") and row.margin_pct == 0


def test_publish_keeps_old_version_on_empty_and_failure(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    version, rows = publish.publish(first, root)
    assert rows == 2 and version
    empty = first.where("id < 0")
    assert publish.publish(empty, root) == (None, 0)
    assert sorted(publish.read_published(spark, root).collect()) == sorted(first.collect())
    boom = first.withColumn("v", F.raise_error(F.lit("failed on purpose")))
    with pytest.raises(Exception):
        publish.publish(boom, root)
    assert sorted(publish.read_published(spark, root).collect()) == sorted(first.collect())


def test_audited_logs_error_and_reraises(spark):
    log = os.path.join(tempfile.mkdtemp(prefix="log-"), "log")

    def fail():
        raise RuntimeError("disk full (made up for the test)")

    with pytest.raises(RuntimeError):
        publish.audited(spark, log, "unification", "unified_sales", "step", fail)
    publish.audited(spark, log, "unification", "unified_sales", "step", lambda: 5)
    rows = sorted(publish.read_log(spark, log).collect(), key=lambda r: r.status)
    assert [(r.status, r.rows_affected) for r in rows] == [("error", None), ("ok", 5)]
    assert "disk full" in rows[0].message


def test_load_log_counts_fact_rows(spark, sf_mid):
    log = loads.load_audit_log(spark, sf_mid).collect()
    ok = [r for r in log if r.status == "ok" and r.target_table == "unified_sales"]
    assert len(ok) == 1 and ok[0].rows_affected == sales.unify_sales_mart(spark, sf_mid).count()


def test_refresh_publish_twice_same_rows(spark, sf_mid):
    root = tempfile.mkdtemp(prefix="mart-")
    a = loads.mart_refresh_publish(spark, sf_mid, root).collect()
    b = loads.mart_refresh_publish(spark, sf_mid, root).collect()
    assert sorted(a) == sorted(b) and len(a) == sales.unify_sales_mart(spark, sf_mid).count()


def test_incremental_append_equals_batch(spark, sf_mid):
    got = streams.mart_incremental_append(spark, sf_mid, work_dir=tempfile.mkdtemp(prefix="append-"))
    sql = (
        "SELECT line_id, order_code, order_date, revenue_usd, total_cost_usd, margin_usd, margin_pct "
        f"FROM ({sales_sql.UNIFY_SALES_MART_SQL})"
    )
    assert_same_rows(got, sf_mid, sql)


def test_ingest_counts(spark, sf_mid):
    import pandas as pd

    stats = {r.table_name: r for r in loads.ingest_raw_extracts(spark, sf_mid, tempfile.mkdtemp(prefix="ingest-")).collect()}
    lines = pd.read_parquet(os.path.join(sf_mid, "order_lines.parquet"))
    distinct = lines.drop_duplicates()
    rejected = int((distinct["quantity"] <= 0).sum())
    r = stats["order_lines"]
    assert (r.rows_read, r.duplicates, r.rejected) == (len(lines), len(lines) - len(distinct), rejected)
    assert r.rows_kept == r.rows_read - r.duplicates - r.rejected


def test_ingest_of_an_empty_extract(spark):
    from lucro.sources import ingest
    from lucro.sources.tables import SCHEMAS

    source, out = tempfile.mkdtemp(prefix="extract-"), tempfile.mkdtemp(prefix="ingest-")
    spark.createDataFrame([], SCHEMAS["shipments"]).write.parquet(os.path.join(source, "shipments.parquet"))
    stats = ingest.ingest_raw_extracts(spark, source, out, tables=("shipments",)).first()
    assert (stats.rows_read, stats.duplicates, stats.rejected, stats.rows_kept) == (0, 0, 0, 0)
    assert ingest.clean_table(spark, out, "shipments").count() == ingest.rejected_rows(spark, out, "shipments").count() == 0


def test_batches_count_once_and_half_written_attempts_not_at_all(spark):
    from lucro.sources.publish import read_batches, write_batch

    root = tempfile.mkdtemp(prefix="batches-")
    assert read_batches(spark, root, spark.range(0).schema).count() == 0
    assert write_batch(spark.range(5), root, 0)
    assert not write_batch(spark.range(100), root, 0)
    # an attempt that stopped while its files were moved into place
    spark.range(70, 73).write.parquet(os.path.join(root, "batch=1", "attempt=stopped"))
    assert read_batches(spark, root).count() == 5
    assert write_batch(spark.range(10, 14), root, 1)
    assert sorted(r.id for r in read_batches(spark, root).collect()) == [0, 1, 2, 3, 4, 10, 11, 12, 13]
    assert {r.batch for r in read_batches(spark, root, last_only=True).collect()} == {1}


def test_load_log_keeps_whole_errors_and_large_counts(spark):
    from lucro.sources import publish

    log, text = os.path.join(tempfile.mkdtemp(prefix="log-"), "log"), "first line\n" + "x" * 2000
    publish.audited(spark, log, "m", "t", "s", lambda: 3_000_000_000)

    def fail():
        raise ValueError(text)

    with pytest.raises(ValueError):
        publish.audited(spark, log, "m", "t", "s", fail)
    rows = {r.status: r for r in publish.read_log(spark, log).collect()}
    assert rows["ok"].rows_affected == 3_000_000_000 and rows["error"].message == text


def test_json_objects_with_text_after_them_fail(spark):
    from lucro.functions.text import is_json_object

    cases = {'{"a":1}': True, " {} ": True, '{"a":1} basura': False, '{"a":1},{"b":2}': False, '{"a":1},"b":2': False, "[1]": False, "{": False, "": False}
    rows = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r.t: r.ok for r in rows.withColumn("ok", is_json_object("t")).collect()} == cases


def test_report_views_read_through_sql_equal_the_reports(spark, sf_small):
    listed = {r.view_name: r.row_count for r in loads.report_views(spark, sf_small).collect()}
    assert set(listed) == {"unified_sales", *loads.VIEWS}
    mart = spark.table("unified_sales")
    for name, report in loads.VIEWS.items():
        via_sql = sorted(map(tuple, spark.sql(f"SELECT * FROM {name}").collect()), key=str)
        assert via_sql == sorted(map(tuple, report(mart).collect()), key=str)
        assert listed[name] == len(via_sql)
    assert_same_rows(spark.sql("SELECT * FROM vw_country_margin"), sf_small, sales_sql.COUNTRY_MARGIN_SQL)


def test_keys_equal_but_for_case_and_accents(spark):
    blind = "UNICODE_CI_AI"
    dim = spark.createDataFrame([(1, "Café"), (2, "té")], "id long, name string")
    names = spark.createDataFrame([("CAFE",), ("café",), ("Mate",), ("MATÉ",), (None,)], "name string")
    assert {(r.name, r.id, r.created) for r in merge.get_or_create(dim, names.where("name is not null"), "name", "id", blind).collect()} == {
        ("CAFE", 1, False), ("MATÉ", 3, True)}
    assert merge.get_or_create(dim, names.where("name is not null"), "name", "id").where("created").count() == 4
    source = spark.createDataFrame([("CAFE", "new"), ("Agua", "x")], "name string, note string")
    merged = merge.upsert(dim.withColumn("note", F.lit("old")), source, ["name"], ["note"], id_col="id", collation=blind)
    assert {(r.id, r.name, r.note) for r in merged.collect()} == {(1, "Café", "new"), (2, "té", "old"), (3, "Agua", "x")}
    moves = spark.createDataFrame([(1, "LOTE-á", 5)], "movement_id long, lot_code string, quantity int")
    lots = spark.createDataFrame([(4, "lote-A", "P"), (3, "Lote-Ä", "Q")], "import_line_id long, lot_code string, product_code string")
    assert [tuple(r) for r in resolve_lot_ids(moves, lots, blind).collect()] == [(1, 3, "Q", 5)]
    assert resolve_lot_ids(moves, lots).isEmpty()


def test_an_order_code_on_two_sites_is_one_order(spark):
    """Made-up fact lines: the brand sold one order through two sites."""
    lines = [("b", 1, "o1"), ("b", 2, "o1"), ("b", 2, "o2"), ("c", 3, "o1")]
    money = ["cast(1 as decimal(16,4)) as revenue_usd", "cast(1 as decimal(16,4)) as margin_usd", "cast(5 as decimal(8,2)) as margin_pct"]
    mart = spark.createDataFrame(lines, "brand string, site_id long, order_code string").selectExpr("*", *money)
    assert {(r.brand, r.sites, r.orders) for r in reports.brand_effectiveness(mart).collect()} == {("b", 2, 2), ("c", 1, 1)}


def test_a_month_has_few_files(spark, tmp_path):
    rows = spark.range(0, 20_000, 1, 40).selectExpr("id", "id % 5 as month")
    publish.publish(rows, str(tmp_path), ["month"])
    files = [f for _, _, names in os.walk(tmp_path / "versions") for f in names if f.endswith(".parquet")]
    assert len(files) <= 10 and publish.read_published(spark, str(tmp_path)).count() == 20_000
