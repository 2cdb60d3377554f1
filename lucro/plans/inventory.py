"""Stock ledger: balances, lot lookups and ordered posting of movement requests.

Balances are sums, so they aggregate map-side before any shuffle: the lot
that carries most of the ledger costs one partial row per map task.
Re-delivered ledger rows share their ``movement_id``; they are collapsed on
that id (a uniformly spread key) before grouping by lot.
"""

from __future__ import annotations

import datetime as dt
import functools
import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lucro.functions.money import dec, to_dec
from lucro.functions.text import compared, norm
from lucro.operators.keys import first_per_key
from lucro.session import shared_dir

RECEIPT = "entrada"
WITHDRAWAL = "salida"
ADJUSTMENT = "ajuste"
UNKNOWN = "desconocido"
KNOWN_TYPES = (RECEIPT, WITHDRAWAL, ADJUSTMENT)


def lots(import_lines: DataFrame) -> DataFrame:
    """One row per lot code (lowest import line id if a code repeats)."""
    return first_per_key(
        import_lines.select("lot_code", "import_line_id", "product_code", "quantity", "lot_expires_on"),
        ["lot_code"],
        ["import_line_id"],
    )


def distinct_movements(stock_movements: DataFrame) -> DataFrame:
    """Ledger rows with re-delivered copies (same ``movement_id``) collapsed."""
    return stock_movements.dropDuplicates(["movement_id"])


def signed_quantity(movement_type: Column, quantity: Column) -> Column:
    """Withdrawals subtract; every other type adds, as stored."""
    return F.when(norm(movement_type) == WITHDRAWAL, -quantity).otherwise(quantity)


def stock_balance(import_lines: DataFrame, stock_movements: DataFrame) -> DataFrame:
    """Balance and movement count per lot of ``import_lines``; 0 when the lot has no rows.

    The lot's initial quantity is not added; rows of unknown lots are ignored.
    """
    moves = distinct_movements(stock_movements).groupBy("lot_code").agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum(signed_quantity(F.col("movement_type"), F.col("quantity"))).alias("balance"),
    )
    lot_codes = lots(import_lines).select("lot_code")
    return lot_codes.join(moves, "lot_code", "left").select(
        "lot_code",
        F.coalesce("movements", F.lit(0)).cast("long").alias("movements"),
        F.coalesce("balance", F.lit(0)).cast(dec(24, 2)).alias("balance"),
    )


def stock_by_product(import_lines: DataFrame, stock_movements: DataFrame, base_products: DataFrame) -> DataFrame:
    """Lots, units received and units on hand per base product (0 without lots)."""
    per_lot = lots(import_lines).join(stock_balance(import_lines, stock_movements), "lot_code")
    g = per_lot.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("lots"), F.sum("quantity").alias("received"), F.sum("balance").alias("on_hand")
    )
    products = base_products.select("product_code").distinct()
    return products.join(g, "product_code", "left").select(
        "product_code",
        F.coalesce("lots", F.lit(0)).cast("long").alias("lots"),
        F.coalesce("received", F.lit(0)).cast(dec(24, 2)).alias("received"),
        F.coalesce("on_hand", F.lit(0)).cast(dec(24, 2)).alias("on_hand"),
    )


def days_of_cover(mart: DataFrame, stock: DataFrame, days: int = 90) -> DataFrame:
    """Per product: units on hand against the recent selling rate.

    The selling window is the ``days`` calendar days up to the latest order
    date of the fact (both ends included); that date is a scalar subquery,
    so the report depends only on the data.  ``avg_daily_units`` is the
    window's units over ``days`` (4 places); ``days_of_cover`` is
    ``max(on_hand, 0) * days / units`` rounded once to 1 place, NULL when
    nothing sold in the window.  ``on_hand`` is the ledger's signed sum and
    stays negative where withdrawals exceeded receipts, so such products show
    up with 0 days of cover.  ``stock`` comes from :func:`stock_by_product`.
    """
    last = mart.agg(F.max("order_date")).scalar()
    recent = (
        mart.where(F.col("order_date").between(F.date_sub(last, days - 1), last))
        .groupBy("product_code")
        .agg(F.sum("quantity").alias("_units"))
    )
    joined = stock.join(recent, "product_code", "left")
    units = F.coalesce(F.col("_units"), F.lit(0))
    stocked = F.greatest(to_dec("on_hand", 18, 2), F.lit(0).cast(dec(18, 2)))
    cover = (stocked * F.lit(days)).cast(dec(22, 2)) / to_dec("_units", 18, 2)
    return joined.select(
        "product_code",
        "on_hand",
        units.cast(dec(24, 2)).alias("units_sold"),
        F.round(to_dec(units, 22, 2) / F.lit(days), 4).cast(dec(20, 4)).alias("avg_daily_units"),
        F.when(F.col("_units") > 0, F.round(cover, 1)).cast(dec(20, 1)).alias("days_of_cover"),
    )


def lot_expiry_watch(
    import_lines: DataFrame, stock_movements: DataFrame, as_of: str | dt.date = "2025-12-31", days: int = 90
) -> DataFrame:
    """Lots with stock left that expire within ``days`` after ``as_of`` (both ends included)."""
    start = F.lit(str(as_of)).cast("date")
    lot_rows = lots(import_lines).where(
        F.col("lot_expires_on").between(start, F.date_add(start, days))
    )
    balances = stock_balance(import_lines, stock_movements)
    joined = lot_rows.join(balances, "lot_code").where(F.col("balance") > 0)
    return joined.select(
        "lot_code", "product_code", "lot_expires_on",
        F.datediff("lot_expires_on", start).cast("int").alias("days_left"), "balance",
    )


def canonical_type(movement_type: Column) -> Column:
    t = norm(movement_type)
    return F.when(t.isin(*KNOWN_TYPES), t).otherwise(F.lit(UNKNOWN))


def movement_type_recode(stock_movements: DataFrame) -> DataFrame:
    """Per raw movement type: canonical type, sign and ledger row count (copies included)."""
    g = stock_movements.groupBy("movement_type").agg(F.count(F.lit(1)).alias("rows"))
    canon = canonical_type(F.col("movement_type"))
    sign = F.when(canon == WITHDRAWAL, -1).when(canon == UNKNOWN, 0).otherwise(1)
    return g.select("movement_type", canon.alias("canonical"), sign.cast("int").alias("sign"), "rows")


def movements_with_known_lot(stock_movements: DataFrame, import_lines: DataFrame) -> DataFrame:
    """Every ledger row (copies included) whose lot code is a known lot."""
    known = import_lines.select("lot_code")
    return stock_movements.join(known, "lot_code", "left_semi").select(
        "movement_id", "lot_code", "movement_type", "quantity", "moved_at"
    )


def resolve_lot_ids(stock_movements: DataFrame, import_lines: DataFrame, collation: str | None = None) -> DataFrame:
    """Swap each ledger row's lot code for the lot's id and product; unknown lots drop out.

    With a ``collation``, codes that it holds equal name one lot, the one with the lowest id.
    """
    lot_ids = import_lines.groupBy(compared("lot_code", collation).alias("_lot")).agg(
        F.min("import_line_id").alias("lot_id"), F.min_by("product_code", "import_line_id").alias("product_code"))
    return stock_movements.join(lot_ids, compared("lot_code", collation) == F.col("_lot")).select(
        "movement_id", "lot_id", "product_code", "quantity")


def opening_receipts(
    import_lines: DataFrame, stock_movements: DataFrame, as_of: dt.datetime | None = None
) -> DataFrame:
    """An opening receipt of the initial quantity for each lot without any receipt yet."""
    receipts = stock_movements.where(norm("movement_type") == RECEIPT).select("lot_code")
    missing = lots(import_lines).join(receipts, "lot_code", "left_anti")
    posted_at = F.lit(as_of).cast("timestamp_ntz") if as_of else F.localtimestamp()
    return missing.select(
        "lot_code",
        F.lit(RECEIPT).alias("movement_type"),
        F.lit("importacion").alias("origin"),
        F.col("quantity").cast(dec(14, 2)).alias("quantity"),
        posted_at.alias("moved_at"),
    )


# Ordered posting -----------------------------------------------------------

DECISION_SCHEMA = T.StructType([
    T.StructField("movement_id", T.LongType()),
    T.StructField("lot_code", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("balance_cents", T.LongType()),
])

BAD_QUANTITY = "bad_quantity"
BAD_TYPE = "bad_type"
UNKNOWN_LOT = "unknown_lot"
INSUFFICIENT = "insufficient_stock"
ACCEPTED = "accepted"

# Request kinds computed on the JVM side before the fold.
KIND_RECEIPT, KIND_WITHDRAWAL, KIND_BAD_QTY, KIND_BAD_TYPE, KIND_UNKNOWN_LOT = 0, 1, 2, 3, 4


def request_kinds(requests: DataFrame, import_lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Classify requests by the order-independent checks, first failure winning.

    Columns: movement_id, lot_code, kind, known (lot exists), cents
    (quantity in hundredths), and the request's own columns named in ``keep``.
    """
    known = lots(import_lines).select("lot_code", F.lit(True).alias("_known"))
    t = norm("movement_type")
    kind = (
        F.when(F.col("quantity") <= 0, KIND_BAD_QTY)
        .when(~t.isin(*KNOWN_TYPES), KIND_BAD_TYPE)
        .when(F.col("_known").isNull(), KIND_UNKNOWN_LOT)
        .when(t == WITHDRAWAL, KIND_WITHDRAWAL)
        .otherwise(KIND_RECEIPT)
    )
    return requests.join(known, "lot_code", "left").select(
        "movement_id",
        "lot_code",
        kind.alias("kind"),
        F.col("_known").isNotNull().alias("known"),
        (F.col("quantity") * 100).cast("long").alias("cents"),
        *keep,
    )


FOLD_WINDOW_MIN = 64
FOLD_WINDOW_MAX = 1 << 16
FOLD_STEPS_AFTER_REJECT = 64


def _step(delta: np.ndarray, kinds: np.ndarray, status: np.ndarray, after: np.ndarray, i: int, j: int, balance: int) -> int:
    """Plain ordered fold of requests ``i:j``; returns the balance."""
    out = []
    for p, (d, k) in enumerate(zip(delta[i:j].tolist(), kinds[i:j].tolist()), start=i):
        if k == KIND_WITHDRAWAL and balance + d < 0:
            status[p] = INSUFFICIENT
        else:
            balance += d
        out.append(balance)
    after[i:j] = out
    return balance


def fold_lot(kinds: np.ndarray, cents: np.ndarray, balance: int) -> tuple[list[str], np.ndarray, int]:
    """Decide one lot's requests in order starting from ``balance`` (hundredths).

    Receipts and adjustments add; a withdrawal larger than the balance is
    rejected and leaves it unchanged; rule failures leave it unchanged too.
    Returns statuses, the balance after each request and the final balance.

    Over a window of requests the running balance is a cumulative sum as
    long as every withdrawal is accepted.  Only withdrawals lower the
    balance, so the first position where the running sum goes negative is
    exactly the first rejected withdrawal: everything before it is accepted
    in one vectorised step.  Around rejections, where stretches are short, a
    plain ordered loop takes over for a few requests; the window doubles
    after every clean stretch.
    """
    kinds = np.asarray(kinds)
    cents = np.asarray(cents, dtype=np.int64)
    n = len(kinds)
    status = np.full(n, ACCEPTED, dtype=object)
    status[kinds == KIND_BAD_QTY] = BAD_QUANTITY
    status[kinds == KIND_BAD_TYPE] = BAD_TYPE
    delta = np.where(kinds == KIND_RECEIPT, cents, np.where(kinds == KIND_WITHDRAWAL, -cents, 0)).astype(np.int64)
    after = np.empty(n, dtype=np.int64)
    i = 0
    window = FOLD_WINDOW_MIN
    while i < n:
        j = min(n, i + window)
        running = balance + np.cumsum(delta[i:j])
        negative = np.flatnonzero(running < 0)
        if negative.size == 0:
            after[i:j] = running
            balance = int(running[-1])
            i = j
            window = min(window * 2, FOLD_WINDOW_MAX)
            continue
        k = int(negative[0])
        after[i:i + k] = running[:k]
        balance = int(running[k - 1]) if k > 0 else balance
        after[i + k] = balance
        status[i + k] = INSUFFICIENT
        i += k + 1
        stop = min(n, i + FOLD_STEPS_AFTER_REJECT)
        balance = _step(delta, kinds, status, after, i, stop, balance)
        i = stop
        window = FOLD_WINDOW_MIN
    return list(status), after, balance


_REASON = {KIND_BAD_QTY: BAD_QUANTITY, KIND_BAD_TYPE: BAD_TYPE}


# Splitting a lot's chain -----------------------------------------------------
#
# A run of requests maps every starting balance b to the balance after it.
# Receipts add; a withdrawal of c subtracts c where the balance is at least
# c and changes nothing below.  Starting from the identity, the map stays a
# set of pieces "b -> b + offset" on [breakpoint_i, breakpoint_i+1): each
# withdrawal splits a piece at most where that piece reaches c.  A run of a
# lot that is cut by a partition boundary is summarised by its map, the maps
# of one lot are chained in order to find where each run starts, and every
# run is then folded on its own.  Maps of real ledgers have a handful of
# pieces.  A map that would outgrow MAX_MAP_PIECES is closed and the next one
# started, so a run may have several, and its requests never leave their partition.

MAX_MAP_PIECES = 256


def _withdraw(xs: np.ndarray, offs: np.ndarray, c: int) -> tuple[np.ndarray, np.ndarray]:
    """A balance map followed by a withdrawal."""
    y = c - offs  # on piece k the balance reaches c from b = y[k] on
    ends = np.r_[xs[1:], np.iinfo(np.int64).max]
    new_offs = np.where(y <= xs, offs - c, offs)
    split = np.flatnonzero((y > xs) & (y < ends))
    if split.size:
        xs = np.insert(xs, split + 1, y[split])
        new_offs = np.insert(new_offs, split + 1, offs[split] - c)
    keep = np.r_[True, new_offs[1:] != new_offs[:-1]]
    return xs[keep], new_offs[keep]


def balance_maps(
    parts: Iterable[tuple[np.ndarray, np.ndarray]], max_pieces: int = MAX_MAP_PIECES
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The balance maps of a run, as (breakpoints, offsets), to be applied one after the other.

    The run comes in parts (kinds, hundredths).  Each map has at most
    ``max_pieces`` pieces, or covers a single request.
    """
    xs, offs, empty = np.zeros(1, np.int64), np.zeros(1, np.int64), True
    for kinds, cents in parts:
        kinds, cents = np.asarray(kinds), np.asarray(cents, dtype=np.int64)
        delta = np.where(kinds == KIND_RECEIPT, cents, np.where(kinds == KIND_WITHDRAWAL, -cents, 0))
        i, n, window = 0, len(kinds), FOLD_WINDOW_MIN
        while i < n:
            if len(xs) == 1:
                # One piece b -> b + o on [0, inf): every withdrawal is accepted for
                # every b >= 0 while o plus the running sum stays >= 0, so the
                # stretch up to the first negative running sum is a plain sum.
                j = min(n, i + window)
                running = offs[0] + np.cumsum(delta[i:j])
                negative = np.flatnonzero(running < 0)
                stop = j if negative.size == 0 else i + int(negative[0])
                if stop > i:
                    offs, empty = running[stop - i - 1:stop - i], False
                window = min(window * 2, FOLD_WINDOW_MAX) if negative.size == 0 else FOLD_WINDOW_MIN
                i = stop
                if i == n or negative.size == 0:
                    continue
            if kinds[i] == KIND_RECEIPT:
                offs = offs + cents[i]
            elif kinds[i] == KIND_WITHDRAWAL:
                after = _withdraw(xs, offs, cents[i])
                if len(after[0]) > max_pieces and not empty:
                    yield xs, offs
                    after = _withdraw(np.zeros(1, np.int64), np.zeros(1, np.int64), cents[i])
                xs, offs = after
            i, empty = i + 1, False
    yield xs, offs


def apply_balance_map(xs: np.ndarray, offs: np.ndarray, balance: int) -> int:
    """Balance after the run for a starting ``balance`` >= 0."""
    k = int(np.searchsorted(xs, balance, side="right")) - 1
    return int(balance + offs[k])


RUN_SUMMARY = "lot_code string, pid int, part int, opening long, breakpoints array<long>, offsets array<long>"
RUN_START = "lot_code string, _pid int, _start long"


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """((lot, partition, opening balance), kinds, hundredths) of rows sorted by lot; a run may come in several pieces."""
    for pdf in batches:
        for (lot, pid, opening), part in pdf.groupby(["lot_code", "_pid", "opening"], sort=False):
            yield (lot, int(pid), int(opening)), part["kind"].to_numpy(), part["cents"].to_numpy()


def _summarize_runs(batches: Iterator[pd.DataFrame], max_pieces: int = MAX_MAP_PIECES) -> Iterator[pd.DataFrame]:
    """mapInPandas body: the balance maps of each (lot, partition) run of the
    rows it receives, sorted by lot and order within the partition."""
    columns = ["lot_code", "pid", "part", "opening", "breakpoints", "offsets"]
    rows = []
    for (lot, pid, opening), run in itertools.groupby(_runs(batches), key=lambda part: part[0]):
        for k, (xs, offs) in enumerate(balance_maps(((kinds, cents) for _, kinds, cents in run), max_pieces)):
            rows.append((lot, pid, k, opening, xs, offs))
            if len(rows) == 1000:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
    yield pd.DataFrame(rows, columns=columns)


def _chain_starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas body: the balance that each run starts from.

    Maps arrive sorted by lot, partition and part; one balance is carried along.
    ``opening`` is the lot's balance before its first run.
    """
    lot, balance = None, 0
    for pdf in batches:
        starts = []
        for row in pdf.itertuples(index=False):
            if row.lot_code != lot:
                lot, balance = row.lot_code, int(row.opening)
            if row.part == 0:
                starts.append((lot, row.pid, balance))
            balance = apply_balance_map(np.asarray(row.breakpoints), np.asarray(row.offsets), balance)
        yield pd.DataFrame(starts, columns=["lot_code", "_pid", "_start"])


def _fold_partitions(batches: Iterator[pd.DataFrame], keep: Sequence[str] = ()) -> Iterator[pd.DataFrame]:
    """mapInPandas body: rows arrive sorted by lot and order within a range
    partition; a lot's run starts from ``_start`` (its opening balance when NULL,
    the lot's only run) and its running balance is carried across batches, so
    memory stays at one batch."""
    current = None
    balance = 0
    for pdf in batches:
        if pdf.empty:
            continue
        lot_codes = pdf["lot_code"].to_numpy()
        kinds = pdf["kind"].to_numpy()
        cents = pdf["cents"].to_numpy()
        known = pdf["known"].to_numpy()
        run_starts = pdf["_start"].fillna(pdf["opening"]).to_numpy()
        status = np.empty(len(pdf), dtype=object)
        after = np.zeros(len(pdf), dtype=np.int64)
        valid = np.ones(len(pdf), dtype=bool)
        # Split the batch into runs of one lot each.
        starts = np.flatnonzero(np.r_[True, lot_codes[1:] != lot_codes[:-1]])
        ends = np.r_[starts[1:], len(pdf)]
        for s, e in zip(starts, ends):
            lot = lot_codes[s]
            if lot != current:
                current, balance = lot, int(run_starts[s])
            if not known[s]:
                # Unknown lot: no balance; the earlier checks still name the reason.
                status[s:e] = [_REASON.get(int(k), UNKNOWN_LOT) for k in kinds[s:e]]
                valid[s:e] = False
                continue
            st, af, balance = fold_lot(kinds[s:e], cents[s:e], balance)
            status[s:e] = st
            after[s:e] = af
        yield pd.DataFrame({
            "movement_id": pdf["movement_id"].to_numpy(),
            "lot_code": lot_codes,
            "status": status,
            "balance_cents": pd.Series(after, dtype="Int64").mask(~valid),
            **{name: pdf[name] for name in keep},
        })


def decide_requests(
    requests: DataFrame,
    order: Sequence[str] = ("movement_id",),
    keep: Sequence[str] = (),
    partitions: int | None = None,
    max_map_pieces: int = MAX_MAP_PIECES,
) -> DataFrame:
    """Decide requests in ``order`` within their lot, each from the balance that the one before left.

    ``requests`` comes from :func:`request_kinds`, with the lot's balance so far
    in hundredths as ``opening``.  Returns the decisions with the balance after
    each, in hundredths, and the columns named in ``keep``.

    Requests are range-partitioned on (lot, order) into ``partitions`` parts
    (default: the shuffle partitions, merged by adaptive execution up to its
    advisory size) and checkpointed to the shared folder, so a lot that holds a
    large share of the requests is spread over several partitions instead of
    landing in one task.  A lot cut by a partition boundary is chained exactly:
    each of its runs is summarised by balance maps of at most ``max_map_pieces``
    pieces, the maps are applied in order to find each run's starting balance (at
    most two cut runs per partition, so that table is bounded by the partition
    count and broadcast), and then every partition folds its rows in order, in
    parallel, holding one batch at a time.
    """
    shared_dir(requests.sparkSession)
    by_range = ("lot_code", *order)
    # Without an explicit count adaptive execution merges neighbouring ranges
    # up to its advisory partition size; merged ranges are still ranges.
    spread = requests.repartitionByRange(partitions, *by_range) if partitions else requests.repartitionByRange(*by_range)
    ranged = spread.sortWithinPartitions(*by_range).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    # A lot is cut when it is found in more than one partition, and only a
    # partition's first and last lot can be.  One row per partition.
    edges = ranged.where("known").groupBy("_pid").agg(
        F.min("lot_code").alias("_first"), F.max("lot_code").alias("_last")
    )
    cut = (
        edges.select("_pid", F.explode(F.array_distinct(F.array("_first", "_last"))).alias("lot_code"))
        .groupBy("lot_code")
        .agg(F.count(F.lit(1)).alias("_parts"))
        .where(F.col("_parts") > 1)
        .select("lot_code")
    )
    cut_rows = ranged.where("known").join(F.broadcast(cut), "lot_code", "left_semi").select(
        "lot_code", "_pid", "opening", "kind", "cents", *[c for c in order if c not in ("kind", "cents")])
    summaries = cut_rows.sortWithinPartitions(*by_range).mapInPandas(
        functools.partial(_summarize_runs, max_pieces=max_map_pieces), RUN_SUMMARY
    )
    run_starts = summaries.repartition("lot_code").sortWithinPartitions("lot_code", "pid", "part").mapInPandas(_chain_starts, RUN_START)
    with_start = ranged.join(F.broadcast(run_starts), ["lot_code", "_pid"], "left")
    schema = T.StructType([*DECISION_SCHEMA.fields, *[requests.schema[name] for name in keep]])
    return with_start.sortWithinPartitions(*by_range).mapInPandas(functools.partial(_fold_partitions, keep=keep), schema)


def in_units(cents: str) -> Column:
    """An amount of hundredths as a balance."""
    return (F.col(cents).cast(dec(24, 0)) / F.lit(100)).cast(dec(24, 2))


def stock_posting_batch(
    import_lines: DataFrame,
    stock_movements: DataFrame,
    partitions: int | None = None,
    max_map_pieces: int = MAX_MAP_PIECES,
) -> DataFrame:
    """Decide every distinct movement request in ``movement_id`` order per lot.

    Checks, first failure wins: quantity <= 0, unknown type, unknown lot,
    then a withdrawal above the current balance.  Each decision depends on
    all earlier decisions of its lot (a rejected withdrawal changes nothing);
    :func:`decide_requests` makes them in parallel.
    """
    kinds = request_kinds(distinct_movements(stock_movements), import_lines).withColumn("opening", F.lit(0).cast("long"))
    decided = decide_requests(kinds, partitions=partitions, max_map_pieces=max_map_pieces)
    return decided.select("movement_id", "lot_code", "status", in_units("balance_cents").alias("balance_after"))
