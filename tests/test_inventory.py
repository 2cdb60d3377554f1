"""Stock posting: batch fold, streaming fold and restart against a plain-Python fold."""

import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lucro.jobs import streams, supply
from lucro.plans import inventory as inv
from lucro.sources.tables import Tables
from lucro.streaming import jobs as streaming

KNOWN = {"entrada", "salida", "ajuste"}


def brute_force(data_dir: str) -> dict[int, tuple]:
    moves = pd.read_parquet(os.path.join(data_dir, "stock_movements.parquet"))
    lots = set(pd.read_parquet(os.path.join(data_dir, "import_lines.parquet"))["lot_code"])
    moves = moves.drop_duplicates("movement_id").sort_values("movement_id")
    balances: dict[str, int] = {}
    out = {}
    for row in moves.itertuples():
        t = str(row.movement_type).strip().lower()
        cents = int(row.quantity * 100)
        known = row.lot_code in lots
        bal = balances.get(row.lot_code, 0)
        if row.quantity <= 0:
            status = "bad_quantity"
        elif t not in KNOWN:
            status = "bad_type"
        elif not known:
            status = "unknown_lot"
        elif t == "salida" and cents > bal:
            status = "insufficient_stock"
        else:
            status = "accepted"
            bal = bal - cents if t == "salida" else bal + cents
        if known:
            balances[row.lot_code] = bal
        out[row.movement_id] = (row.lot_code, status, bal if known else None)
    return out


def as_dict(df):
    return {
        r.movement_id: (r.lot_code, r.status, None if r.balance_after is None else int(r.balance_after * 100))
        for r in df.collect()
    }


def test_fold_rules():
    kinds = [inv.KIND_RECEIPT, inv.KIND_WITHDRAWAL, inv.KIND_WITHDRAWAL, inv.KIND_RECEIPT]
    cents = [1000, 1500, 1000, 200]
    status, after, final = inv.fold_lot(kinds, cents, 0)
    assert status == ["accepted", "insufficient_stock", "accepted", "accepted"]
    assert list(after) == [1000, 1000, 0, 200] and final == 200


def test_exact_withdrawal_passes():
    status, after, final = inv.fold_lot([inv.KIND_RECEIPT, inv.KIND_WITHDRAWAL], [500, 500], 0)
    assert status == ["accepted", "accepted"] and final == 0


def test_batch_matches_brute_force(spark, sf_mid):
    assert as_dict(supply.stock_posting_batch(spark, sf_mid)) == brute_force(sf_mid)


def test_odd_rows_batch(spark, data_root):
    odd = os.path.join(data_root, "odd")
    assert as_dict(supply.stock_posting_batch(spark, odd)) == brute_force(odd)


def busiest_lot_parts(decisions) -> int:
    top = decisions.groupBy("lot_code").count().orderBy(F.desc("count")).first().lot_code
    return decisions.where(F.col("lot_code") == top).select(F.spark_partition_id()).distinct().count()


def test_busy_lot_cut_over_many_partitions_matches_brute_force(spark, sf_mid):
    t = Tables(spark, sf_mid)
    decided = inv.stock_posting_batch(t.import_lines, t.stock_movements, partitions=64)
    assert busiest_lot_parts(decided) > 1
    assert as_dict(decided) == brute_force(sf_mid)


def test_cut_runs_summarised_by_many_small_maps(spark, sf_mid):
    t = Tables(spark, sf_mid)
    decided = inv.stock_posting_batch(t.import_lines, t.stock_movements, partitions=64, max_map_pieces=1)
    assert as_dict(decided) == brute_force(sf_mid)


def test_stream_matches_batch(spark, sf_mid):
    work = tempfile.mkdtemp(prefix="posting-")
    got = as_dict(streams.stock_posting_stream(spark, sf_mid, work_dir=work))
    assert got == brute_force(sf_mid)


def test_stream_restart_resumes_without_double_posting(spark, sf_mid):
    """Feed the ledger in four files; stop after two, restart from the checkpoint."""
    work = tempfile.mkdtemp(prefix="posting-restart-")
    feed = os.path.join(work, "feed")
    os.makedirs(feed)
    table = pq.read_table(os.path.join(sf_mid, "stock_movements.parquet"))
    n = table.num_rows
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    t = Tables(spark, sf_mid)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")

    def run():
        q = streaming.stock_posting_query(
            streaming.read_stream(spark, feed, "stock_movements", files_per_trigger=1), t.import_lines, out, ckpt
        )
        q.awaitTermination()

    for i in range(2):
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), os.path.join(feed, f"part-{i}.parquet"))
    run()
    first = streaming.read_decisions(spark, out).count()
    for i in range(2, 4):
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), os.path.join(feed, f"part-{i}.parquet"))
    run()
    decisions = streaming.read_decisions(spark, out)
    assert 0 < first < decisions.count()
    assert decisions.count() == decisions.select("movement_id").distinct().count()
    assert as_dict(decisions) == brute_force(sf_mid)


def test_byte_capped_stream_posts_file_by_file(spark, sf_mid):
    work = tempfile.mkdtemp(prefix="posting-bytes-")
    feed = os.path.join(work, "feed")
    os.makedirs(feed)
    table = pq.read_table(os.path.join(sf_mid, "stock_movements.parquet"))
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    for i in range(3):
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), os.path.join(feed, f"part-{i}.parquet"))
    t = Tables(spark, sf_mid)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    requests = streaming.read_stream(spark, feed, "stock_movements", bytes_per_trigger=1)
    streaming.stock_posting_query(requests, t.import_lines, out, ckpt).awaitTermination()
    batches = [d for d in os.listdir(os.path.join(out, "decisions")) if d.startswith("batch=")]
    assert len(batches) == 3
    assert as_dict(streaming.read_decisions(spark, out)) == brute_force(sf_mid)


def _loop_fold(kinds, cents, balance):
    status, after = [], []
    for k, c in zip(kinds, cents):
        s = "accepted"
        if k == inv.KIND_RECEIPT:
            balance += c
        elif k == inv.KIND_WITHDRAWAL:
            if c <= balance:
                balance -= c
            else:
                s = "insufficient_stock"
        elif k == inv.KIND_BAD_QTY:
            s = "bad_quantity"
        elif k == inv.KIND_BAD_TYPE:
            s = "bad_type"
        status.append(s)
        after.append(balance)
    return status, after, balance



@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from([0, 0, 1, 1, 2, 3]), st.integers(1, 1000)), max_size=3000),
    st.integers(0, 2000),
)
def test_vectorised_fold_equals_ordered_loop(ops, start):
    kinds = [k for k, _ in ops]
    cents = [c for _, c in ops]
    got = inv.fold_lot(kinds, cents, start)
    want = _loop_fold(kinds, cents, start)
    assert got[0] == want[0] and list(got[1]) == want[1] and got[2] == want[2]
    assert all(b >= 0 for b in want[1]) or start < 0


def test_posting_job_writes_ledger_and_rejects(spark, sf_mid):
    from lucro.jobs import loads

    work = tempfile.mkdtemp(prefix="posting-job-")
    decided = as_dict(loads.stock_posting_batch(spark, sf_mid, work_dir=work))
    assert decided == brute_force(sf_mid)
    ledger = {r.movement_id for r in spark.read.parquet(os.path.join(work, "ledger")).collect()}
    rejected = {r.movement_id: r.reason for r in spark.read.parquet(os.path.join(work, "rejected")).collect()}
    assert ledger == {k for k, v in decided.items() if v[1] == "accepted"}
    assert rejected == {k: v[1] for k, v in decided.items() if v[1] != "accepted"}


def test_opening_receipts_second_run_adds_nothing(spark, sf_mid):
    from lucro.jobs import loads
    from lucro.plans import inventory as plans

    work = tempfile.mkdtemp(prefix="receipts-")
    first = loads.opening_receipts(spark, sf_mid, work_dir=work)
    ledger = spark.read.parquet(os.path.join(work, "ledger"))
    t = Tables(spark, sf_mid)
    assert ledger.select("movement_id").distinct().count() == first.count()
    assert ledger.agg({"movement_id": "min"}).first()[0] > t.stock_movements.agg({"movement_id": "max"}).first()[0]
    extended = t.stock_movements.unionByName(ledger.select(*t.stock_movements.columns))
    assert plans.opening_receipts(t.import_lines, extended).count() == 0
    before = ledger.count()
    assert loads.opening_receipts(spark, sf_mid, work_dir=work).count() == 0
    assert spark.read.parquet(os.path.join(work, "ledger")).count() == before


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from([0, 0, 1, 1, 1, 2, 3]), st.integers(1, 400)), max_size=400),
    st.lists(st.integers(0, 5000), min_size=1, max_size=20),
)
def test_balance_map_equals_fold_for_every_start(ops, starts):
    kinds = [k for k, _ in ops]
    cents = [c for _, c in ops]
    [(xs, offs)] = inv.balance_maps([(kinds[:100], cents[:100]), (kinds[100:], cents[100:])], max_pieces=10_000)
    assert xs[0] == 0 and all(a < b for a, b in zip(xs, xs[1:]))
    for b in [*starts, *xs.tolist(), *(x - 1 for x in xs.tolist() if x > 0)]:
        assert inv.apply_balance_map(xs, offs, b) == _loop_fold(kinds, cents, b)[2]


def test_maps_closed_at_their_limit_chain_to_the_same_balances(spark):
    """Halving withdrawals, made up for the test, double the pieces of a map with each request."""
    halving = [(inv.KIND_WITHDRAWAL, 1 << k) for k in range(20, 0, -1)]
    ops = (halving + [(inv.KIND_RECEIPT, 12345)]) * 6
    kinds, cents = [k for k, _ in ops], [c for _, c in ops]
    maps = list(inv.balance_maps([(kinds, cents)], max_pieces=64))
    assert len(maps) > 6 and max(len(xs) for xs, _ in maps) <= 64
    for start in (0, 1, 777, 1 << 19, (1 << 21) - 1, 1 << 30):
        balance = start
        for xs, offs in maps:
            balance = inv.apply_balance_map(xs, offs, balance)
        assert balance == _loop_fold(kinds, cents, start)[2]

    requests = [(i, "L", k, True, c, 5_000_000) for i, (k, c) in enumerate(ops * 20)]
    frame = spark.createDataFrame(requests, "movement_id long, lot_code string, kind int, known boolean, cents long, opening long")
    decided = inv.decide_requests(frame, partitions=6, max_map_pieces=64)
    assert decided.select(F.spark_partition_id()).distinct().count() > 1
    got = {r.movement_id: (r.status, r.balance_cents) for r in decided.collect()}
    status, after, _ = _loop_fold([k for k, _ in ops] * 20, [c for _, c in ops] * 20, 5_000_000)
    assert got == dict(enumerate(zip(status, after)))


def test_lot_with_a_third_of_all_requests_is_split_and_exact(spark):
    """Requests made up for the test: lot L0 carries a third of them; odd rows
    include zero and negative quantities, unknown types, an unknown lot,
    re-delivered copies and ids out of arrival order."""
    import datetime as dt
    import random
    from decimal import Decimal

    from lucro.sources.tables import SCHEMAS

    rng = random.Random(7)
    day = dt.date(2025, 1, 1)
    created = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    lots = [f"L{i}" for i in range(40)]
    import_rows = [
        (i, i, "S", "CL", "CLP", day, day, lot, "P1", Decimal("10.00"), Decimal("1.0000"), Decimal("10.0000"),
         Decimal("1.000000"), Decimal("1.0000"), Decimal("10.0000"), None, created)
        for i, lot in enumerate(lots)
    ]
    types = ["entrada", "salida", "salida", " Salida ", "ajuste", "devolucion"]
    moves = []
    for mid in rng.sample(range(1, 30_000), 6000):
        lot = "L0" if rng.random() < 1 / 3 else rng.choice(lots[1:] + ["NO-SUCH-LOT"])
        qty = Decimal(rng.choice([0, -5, 1, 2, 3, 5, 8, 13, 20, 50])) + Decimal("0.25") * rng.randint(0, 3)
        moves.append((mid, lot, rng.choice(types), "test", qty, None, None, dt.datetime(2025, 1, 1)))
    moves += rng.sample(moves, 200)  # re-delivered copies
    lines = spark.createDataFrame(import_rows, SCHEMAS["import_lines"])
    movements = spark.createDataFrame(moves, SCHEMAS["stock_movements"])

    decided = inv.stock_posting_batch(lines, movements, partitions=8)
    assert busiest_lot_parts(decided) > 1
    got = as_dict(decided)

    want = {}
    balances: dict[str, int] = {}
    for mid, lot, kind, _, qty, *_ in sorted(set(moves)):
        t = kind.strip().lower()
        cents = int(qty * 100)
        bal = balances.get(lot, 0)
        if qty <= 0:
            status = "bad_quantity"
        elif t not in KNOWN:
            status = "bad_type"
        elif lot not in lots:
            status = "unknown_lot"
        elif t == "salida" and cents > bal:
            status = "insufficient_stock"
        else:
            status = "accepted"
            bal = bal - cents if t == "salida" else bal + cents
        if lot in lots:
            balances[lot] = bal
        want[mid] = (lot, status, bal if lot in lots else None)
    assert got == want
