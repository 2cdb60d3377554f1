"""Daily sales and incremental fact append: stop after part of the input, restart from the checkpoint."""

import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from lucro.jobs.streams import statics
from lucro.plans import sales_sql, supply_sql
from lucro.sources.publish import read_batches
from lucro.sources.tables import Tables
from lucro.streaming import history
from lucro.streaming import jobs as streaming
from tests.oracle import assert_same_rows


def _feed_in_parts(src: str, feed: str, parts: int):
    table = pq.read_table(src)
    n = table.num_rows
    cuts = [n * i // parts for i in range(parts + 1)]
    for i in range(parts):
        yield lambda i=i: pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), os.path.join(feed, f"part-{i}.parquet"))


def test_daily_sales_restart(spark, sf_mid):
    work = tempfile.mkdtemp(prefix="daily-")
    feed, out, ckpt = (os.path.join(work, x) for x in ("feed", "out", "ckpt"))
    os.makedirs(feed)
    writers = list(_feed_in_parts(os.path.join(sf_mid, "order_lines.parquet"), feed, 3))
    orders = Tables(spark, sf_mid).sale_orders
    for step in (writers[:1], writers[1:]):
        for w in step:
            w()
        q = streaming.daily_sales_query(streaming.read_stream(spark, feed, "order_lines", 1), orders, out, ckpt)
        q.awaitTermination()
    assert_same_rows(streaming.read_daily(spark, out), sf_mid, supply_sql.DAILY_SALES_STREAM_SQL)


def test_fact_append_restart_no_line_doubled(spark, sf_mid):
    work = tempfile.mkdtemp(prefix="append-")
    feed, out, ckpt = (os.path.join(work, x) for x in ("feed", "out", "ckpt"))
    os.makedirs(feed)
    writers = list(_feed_in_parts(os.path.join(sf_mid, "order_lines.parquet"), feed, 4))
    dims = statics(Tables(spark, sf_mid))
    for step in (writers[:2], writers[2:]):
        for w in step:
            w()
        q = streaming.mart_append_query(streaming.read_stream(spark, feed, "order_lines", 1), dims, out, ckpt)
        q.awaitTermination()
    got = streaming.read_appended_lines(spark, out).select(
        "line_id", "order_code", "order_date", "revenue_usd", "total_cost_usd", "margin_usd", "margin_pct"
    )
    assert got.count() == got.select("line_id").distinct().count()
    sql = (
        "SELECT line_id, order_code, order_date, revenue_usd, total_cost_usd, margin_usd, margin_pct "
        f"FROM ({sales_sql.UNIFY_SALES_MART_SQL})"
    )
    assert_same_rows(got, sf_mid, sql)


def test_posting_follows_arrival_whatever_the_batches(spark, sf_small):
    """Requests arrive with ids in no order; one file or four give what a plain replay gives."""
    import datetime as dt
    from decimal import Decimal

    pick, t = random.Random(3), Tables(spark, sf_small)
    lots = [r.lot_code for r in t.import_lines.select("lot_code").limit(3).collect()]
    ids = pick.sample(range(1000), 400)
    rows = [(i, pick.choice(lots), pick.choice(["entrada", "salida"]), "x", Decimal(pick.randint(1, 9)), None, None, dt.datetime(2025, 1, 1)) for i in ids]
    balance, expected = dict.fromkeys(lots, 0), {}
    for i, lot, kind, _, quantity, *_ in rows:
        after = balance[lot] + (quantity if kind == "entrada" else -quantity)
        expected[i] = after >= 0
        balance[lot] = after if after >= 0 else balance[lot]
    schema = pq.read_schema(os.path.join(sf_small, "stock_movements.parquet"))
    table = pa.Table.from_pylist([dict(zip(t.stock_movements.columns, r)) for r in rows], schema=schema.remove_metadata())
    for parts in (1, 4):
        work = tempfile.mkdtemp(prefix="posting-")
        feed = os.path.join(work, "feed")
        os.makedirs(feed)
        for k in range(parts):
            size = len(rows) // parts
            pq.write_table(table.slice(k * size, size), os.path.join(feed, f"part-{k}.parquet"))
            os.utime(os.path.join(feed, f"part-{k}.parquet"), (1_700_000_000 + k, 1_700_000_000 + k))
        stream = streaming.read_stream(spark, feed, "stock_movements", 1)
        streaming.stock_posting_query(stream, t.import_lines, os.path.join(work, "out"), os.path.join(work, "ckpt")).awaitTermination()
        got = {r.movement_id: r.status == "accepted" for r in streaming.read_decisions(spark, os.path.join(work, "out")).collect()}
        assert got == expected
        ledger = read_batches(spark, os.path.join(work, "out", "ledger"))
        assert {*t.stock_movements.columns} <= {*ledger.columns} and ledger.where("quantity is null").isEmpty()


def test_late_copies_count_once_over_many_batches(spark, tmp_path):
    """Twenty small batches, made up for the test, with copies of rows from any batch before."""
    pick, root = random.Random(8), str(tmp_path / "seen")
    history.MERGED_RUNS, before = 3, history.MERGED_RUNS
    try:
        seen, ids = set(), iter(pick.sample(range(10**9), 400))
        for number in range(20):
            rows = [next(ids) for _ in range(10)] + pick.choices(sorted(seen), k=5 if seen else 0)
            batch = spark.createDataFrame([(i,) for i in rows], "id long").distinct()
            fresh = history.unseen(batch, "id", root, number)
            assert {r.id for r in fresh.collect()} == set(rows) - seen
            for _ in range(2):  # the second time stands for a replay
                history.mark_seen(fresh, "id", root, number)
            seen |= set(rows)
        runs = history._runs(spark, root, 20)
        assert sum(map(len, runs.values())) <= 6 and {r.id for r in history.read_history(spark, root, batch.schema, 20).collect()} == seen
    finally:
        history.MERGED_RUNS = before


def test_orders_meet_their_shipments_in_any_order(spark, sf_small, tmp_path):
    feeds = {name: str(tmp_path / name) for name in ("sale_orders", "shipments")}
    steps = {}
    for name, feed in feeds.items():
        os.makedirs(feed)
        steps[name] = list(_feed_in_parts(os.path.join(sf_small, f"{name}.parquet"), feed, 3))
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    # Shipments come first, then orders and shipments in turn; the query stops and restarts in between.
    for arriving in ([steps["shipments"][2]], steps["sale_orders"][:2], [steps["shipments"][0], steps["sale_orders"][2]], [steps["shipments"][1]]):
        for write in arriving:
            write()
        query = streaming.fulfilment_query(*[streaming.read_stream(spark, feed, name, 1) for name, feed in feeds.items()], out, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
    # A copy that comes again later counts once.
    pq.write_table(pq.read_table(os.path.join(sf_small, "shipments.parquet")).slice(0, 50), os.path.join(feeds["shipments"], "again.parquet"))
    streaming.fulfilment_query(*[streaming.read_stream(spark, feed, name, 1) for name, feed in feeds.items()], out, checkpoint).awaitTermination()
    assert_same_rows(streaming.read_fulfilment(spark, out), sf_small, supply_sql.ORDER_FULFILMENT_SQL)
