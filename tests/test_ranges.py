"""Range joins and as-of lookups equal comparing all pairs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lucro.operators.asof import attach_latest
from lucro.operators.ranges import range_join
from lucro.plans import fx


def made_up_ranges(pick, as_value):
    rows = []
    for i in range(300):
        low = pick.randint(-500, 3000)
        high = pick.choice([None, low, low + 1, low + pick.randint(0, 40), low + pick.randint(0, 4000), low - 3])
        rows.append((i, pick.choice("abc"), as_value(low), None if high is None else as_value(high)))
    return rows + [(900, "a", None, as_value(5)), (901, None, as_value(0), as_value(9))]


@pytest.mark.parametrize("kind, as_value", [
    ("long", int), ("double", lambda n: n / 7), ("date", lambda n: dt.date(2000, 1, 1) + dt.timedelta(days=n)),
    ("timestamp_ntz", lambda n: dt.datetime(1970, 1, 1) + dt.timedelta(seconds=n * 1234))])
def test_ranges_of_all_lengths(spark, kind, as_value):
    pick = random.Random(kind)
    ranges = made_up_ranges(pick, as_value)
    values = [(i, pick.choice("abcd"), as_value(pick.randint(-600, 4000))) for i in range(500)] + [(900, "a", None), (901, None, as_value(1))]
    v = spark.createDataFrame(values, f"v long, vk string, at {kind}")
    r = spark.createDataFrame(ranges, f"r long, rk string, lo {kind}, hi {kind}")
    for keyed in (False, True):
        for closed in (False, True):
            want = sorted((i, j) for i, k, at in values for j, rk, lo, hi in ranges
                          if at is not None and lo is not None and lo <= at and (hi is None or at < hi or closed and at == hi)
                          and (not keyed or k is not None and k == rk))
            got = range_join(v, r, "at", "lo", "hi", keys={"vk": "rk"} if keyed else None, include_high=closed)
            assert sorted((x.v, x.r) for x in got.collect()) == want
    assert range_join(v, r.where("false"), "at", "lo", "hi").count() == 0


def test_latest_entry_of_a_busy_key(spark):
    """Half of the rows share one key and one moment; entries begin before, at and after rows."""
    pick = random.Random(3)
    history = [(k, at, f"{k}{at}") for k in "abc" for at in pick.sample(range(1000), 300)]
    rows = [(i, "a" if i % 2 else pick.choice(["b", "c", "d", None]), 500 if i % 2 else pick.choice([None, *range(1000)])) for i in range(4000)]
    h = spark.createDataFrame(history, "key string, at int, entry string")
    found = attach_latest(spark.createDataFrame(rows, "id int, key string, at int"), "key", "at", h, "key", "at", "latest").collect()
    assert len(found) == len(rows)
    for r in found:
        begun = [(at, name) for k, at, name in history if k == r.key and r["at"] is not None and at <= r["at"]]
        assert (r.latest and r.latest.entry) == (max(begun)[1] if begun else None)


def test_daily_rates_over_twenty_years(spark):
    """Long histories are merged, short ones joined; both give each row its one rate."""
    first = dt.date(2005, 1, 1)
    raw = spark.range(20 * 365).selectExpr(
        "id as rate_id", "'CLP' as quote_currency", "cast(500 + id % 90 as decimal(14,6)) as rate",
        f"date_add(date'{first}', cast(id as int)) as valid_from", f"date_add(date'{first}', cast(id + if(id % 50 = 0, 0, 1) as int)) as valid_to")
    periods = fx.fx_period_cleanup(raw)
    rows = spark.range(5000).selectExpr("id", "if(id % 7 = 0, 'PEN', 'CLP') as cur", f"date_add(date'{first}', cast(id * 2 - 500 as int)) as day",
                                        "id as rate_of_row")
    merged = fx.attach_rate_asof(rows, "cur", "day", periods)
    joined = fx.attach_rate_asof(rows, "cur", "day", periods, short=10_000)
    assert merged.columns == joined.columns
    assert sorted(merged.collect(), key=lambda r: r.id) == sorted(joined.collect(), key=lambda r: r.id)
    want = {i: i * 2 - 500 for i in range(5000) if i % 7 and 0 <= i * 2 - 500 < 20 * 365 and (i * 2 - 500) % 50}
    assert {r.id: r.rate_id for r in merged.where(F.col("rate").isNotNull()).collect()} == want
