"""Property tests on generated rows (all values made up by hypothesis).

Each example builds many groups at once, so one Spark job checks them all.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lucro.operators.allocation import prorate
from lucro.plans import fx
from lucro.sources.tables import SCHEMAS

CENT4 = Decimal("0.0001")

money = st.decimals(min_value=0, max_value=99999, places=4, allow_nan=False, allow_infinity=False)
weights = st.one_of(st.just(Decimal("0.0000")), money)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(money, money, st.lists(weights, min_size=1, max_size=7)), min_size=1, max_size=40))
def test_prorated_shares_add_up_to_the_header(spark, orders):
    rows = []
    line_id = 0
    for order_id, (tax, cost, ws) in enumerate(orders):
        for w in ws:
            line_id += 1
            rows.append((order_id, line_id, w, tax, cost))
    df = spark.createDataFrame(
        rows,
        "order_id long, line_id long, weight decimal(16,4), tax decimal(16,4), cost decimal(16,4)",
    )
    got = prorate(df, "order_id", "weight", "line_id", {"tax_share": "tax", "cost_share": "cost"}).collect()
    assert len(got) == len(rows)
    by_order: dict[int, list] = {}
    for r in got:
        by_order.setdefault(r.order_id, []).append(r)
    for order_id, (tax, cost, ws) in enumerate(orders):
        lines = by_order[order_id]
        assert sum(r.tax_share for r in lines) == tax
        assert sum(r.cost_share for r in lines) == cost
        total_w = sum(ws)
        first = min(lines, key=lambda r: (-r.weight, r.line_id))
        for r in lines:
            if r.line_id == first.line_id:
                continue
            # every line but the one taking the remainder holds its exact share, rounded
            exact = (tax * r.weight / total_w) if total_w else tax / len(ws)
            assert abs(r.tax_share - exact) <= CENT4 / 2 + Decimal("1e-12")


days = st.integers(0, 120).map(lambda n: dt.date(2025, 1, 1) + dt.timedelta(days=n))
rate_rows = st.lists(
    st.tuples(
        st.sampled_from(["ARS", "CLP", "PEN"]),
        st.decimals(min_value=1, max_value=999, places=6, allow_nan=False, allow_infinity=False),
        days,
        st.one_of(st.none(), st.integers(1, 60)),
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rate_rows, st.lists(st.tuples(st.sampled_from(["ARS", "CLP", "PEN", "UYU"]), days), min_size=1, max_size=60))
def test_asof_lookup_keeps_every_row_once_and_inside_its_period(spark, rates, orders):
    fx_rows = [
        (i + 1, "USD", cur, rate, start, None if length is None else start + dt.timedelta(days=length), "test")
        for i, (cur, rate, start, length) in enumerate(rates)
    ]
    periods = fx.fx_period_cleanup(spark.createDataFrame(fx_rows, SCHEMAS["fx_rates"]))
    order_df = spark.createDataFrame(
        [(i, cur, day) for i, (cur, day) in enumerate(orders)], "order_id long, cur string, day date"
    )
    got = fx.attach_rate_asof(order_df, "cur", "day", periods).collect()
    assert sorted(r.order_id for r in got) == list(range(len(orders)))
    kept = {r.rate_id: r for r in periods.collect()}
    for r in got:
        if r.rate_id is None:
            # no kept period of the currency contains the day
            assert not any(
                p.quote_currency == r.cur and p.valid_from <= r.day and (p.effective_to is None or r.day < p.effective_to)
                for p in kept.values()
            )
            continue
        p = kept[r.rate_id]
        assert p.quote_currency == r.cur and p.valid_from <= r.day
        assert p.effective_to is None or r.day < p.effective_to
