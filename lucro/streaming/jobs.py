"""Structured Streaming jobs.

All read append-only extracts as file streams and write through
``foreachBatch`` under the micro-batch's number.  A restarted query re-runs an
unfinished batch under the same number, readers see finished attempts only, and
the checkpoint holds the source's offsets, so a stop at any point neither loses
nor doubles rows.

Re-deliveries can arrive at any later time, so every id ever seen counts.  Seen
ids and running balances are tables beside the output
(:mod:`lucro.streaming.history`); the streams keep no state in executors, and a
batch is an ordinary distributed job over its rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lucro.functions.clock import utc_wall_clock
from lucro.functions.money import dec
from lucro.operators.keys import first_per_key
from lucro.plans import inventory as inv
from lucro.plans.sales import unify_sales
from lucro.sources.publish import finished_batches, read_batches, staged, write_batch
from lucro.sources.tables import SCHEMAS
from lucro.streaming.history import add_to_history, mark_seen, read_history, unseen


def read_stream(
    spark: SparkSession,
    source: str,
    table: str,
    files_per_trigger: int | None = None,
    bytes_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream of one extract: ``source`` is a folder of Parquet files or one file.

    A single file is streamed as its folder filtered to that file name, so
    files added to the folder later under the same name pattern are picked up.
    ``files_per_trigger`` or ``bytes_per_trigger`` (not both) caps how much
    input one micro-batch takes; a file larger than the byte cap still forms
    one batch by itself.
    """
    if files_per_trigger and bytes_per_trigger:
        raise ValueError("give files_per_trigger or bytes_per_trigger, not both")
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(bytes_per_trigger))
    if source.endswith(".parquet") and os.path.isfile(source):
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    return reader.parquet(source)


def _start(rows: DataFrame, write, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# Stock posting ---------------------------------------------------------------

# The rest of a request, for its ledger row.
MOVEMENT = [f.name for f in SCHEMAS["stock_movements"].fields if f.name not in inv.DECISION_SCHEMA.names]
ARRIVAL = T.StructType([
    T.StructField("file_modification_time", T.TimestampType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("row_index", T.LongType()),
])
DECIDED = T.StructType([*inv.DECISION_SCHEMA.fields, *[SCHEMAS["stock_movements"][name] for name in MOVEMENT], *ARRIVAL.fields])
BALANCES = T.StructType([
    T.StructField("lot_code", T.StringType()), T.StructField("opening", T.LongType()), T.StructField("as_of", T.LongType())])

# Input bytes per posting micro-batch.
POSTING_BYTES_PER_TRIGGER = 256 * 1024 * 1024


def _latest_balances(rows: DataFrame) -> DataFrame:
    return rows.groupBy("lot_code").agg(F.max_by("opening", "as_of").alias("opening"), F.max("as_of").alias("as_of"))


def stock_posting_query(
    requests: DataFrame, import_lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the posting stream: one running balance per lot.

    Of a request delivered more than once, the first copy counts.  Requests are
    classified against the static lot list, then decided in the order in which they
    arrived: by file time, then by place in the file.  A lot that brings most of a
    micro-batch is spread over many tasks, as in the batch job
    (:func:`lucro.plans.inventory.decide_requests`).  Decisions land in
    ``out_dir/decisions`` and accepted movements in ``out_dir/ledger``.
    """
    decisions, ledger, seen, balances = (os.path.join(out_dir, name) for name in ("decisions", "ledger", "seen", "balances"))

    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        fresh = unseen(first_per_key(batch, ["movement_id"], ARRIVAL.names), "movement_id", seen, number)
        opening = _latest_balances(read_history(spark, balances, BALANCES, number)).select("lot_code", "opening")
        kinds = inv.request_kinds(fresh, import_lines, keep=[*MOVEMENT, *ARRIVAL.names]).join(opening, "lot_code", "left")
        decided = inv.decide_requests(kinds.fillna(0, ["opening"]), order=ARRIVAL.names, keep=[*MOVEMENT, *ARRIVAL.names])
        write_batch(decided, decisions, number)

        decided = read_batches(spark, decisions, DECIDED, only=[number])
        write_batch(decided.where(F.col("status") == inv.ACCEPTED).select(*SCHEMAS["stock_movements"].names), ledger, number)
        after = decided.where("balance_cents is not null").groupBy("lot_code").agg(
            F.max_by("balance_cents", F.struct(*ARRIVAL.names)).alias("opening"), F.lit(number).cast("long").alias("as_of"))
        add_to_history(after.select(*BALANCES.names), balances, number, _latest_balances)
        mark_seen(decided, "movement_id", seen, number)

    placed = requests.select("*", *[F.col(f"_metadata.{name}") for name in ARRIVAL.names])
    return _start(placed, write, checkpoint, available_now)


def read_decisions(spark: SparkSession, out_dir: str) -> DataFrame:
    d = read_batches(spark, os.path.join(out_dir, "decisions"), inv.DECISION_SCHEMA)
    return d.select("movement_id", "lot_code", "status", inv.in_units("balance_cents").alias("balance_after"))


# Daily sales -------------------------------------------------------------------

DAILY_SCHEMA = T.StructType([
    T.StructField("site_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("lines", T.LongType()),
    T.StructField("revenue_local", dec(26, 4)),
])


def daily_sales_query(
    lines: DataFrame, sale_orders: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Running revenue per (site, order day) from a stream of order lines.

    A line counts once, on its order's day, however late it arrives.  Each
    micro-batch adds to the totals of the one before and writes them anew (one
    row per site and day) to ``out_dir/totals``.
    """
    orders = sale_orders.select("order_id", "site_id", F.to_date("ordered_at").alias("order_date"))
    totals, seen = os.path.join(out_dir, "totals"), os.path.join(out_dir, "seen")

    def write(batch: DataFrame, number: int) -> None:
        fresh = staged(unseen(batch.select("line_id", "order_id", "subtotal_local").dropDuplicates(["line_id"]), "line_id", seen, number), "new-lines")
        new = fresh.join(orders, "order_id").select(
            "site_id", "order_date", F.lit(1).cast("long").alias("lines"), F.col("subtotal_local").alias("revenue_local"))
        summed = new.unionByName(read_daily(batch.sparkSession, out_dir)).groupBy("site_id", "order_date").agg(
            F.sum("lines").alias("lines"), F.sum("revenue_local").cast(dec(26, 4)).alias("revenue_local"))
        write_batch(summed, totals, number)
        mark_seen(fresh, "line_id", seen, number)

    return _start(lines, write, checkpoint, available_now)


def read_daily(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest totals written by :func:`daily_sales_query`."""
    return read_batches(spark, os.path.join(out_dir, "totals"), DAILY_SCHEMA, last_only=True).drop("batch")


# Incremental fact append ----------------------------------------------------------


def mart_append_query(
    lines: DataFrame, statics: dict[str, DataFrame], out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append fact rows for newly arrived order lines to ``out_dir/lines``.

    Each micro-batch's distinct new lines go through the same fact-table
    plan as the batch job, against the dimension tables as they stand when
    the batch runs, and are written under the batch's number.
    """
    seen = os.path.join(out_dir, "seen")

    def write(batch: DataFrame, number: int) -> None:
        fresh = staged(unseen(batch.dropDuplicates(["line_id"]), "line_id", seen, number), "new-lines")
        rows = unify_sales(
            fresh, statics["sale_orders"], statics["web_sites"], statics["countries"], statics["listings"],
            statics["shipments"], statics["fx_rates"], statics["base_products"], statics["import_lines"],
        )
        write_batch(rows.drop("order_id", "listing_id", "currency_code", "mapped"), os.path.join(out_dir, "lines"), number)
        mark_seen(fresh, "line_id", seen, number)

    return _start(lines, write, checkpoint, available_now)


def read_appended_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The fact rows appended by :func:`mart_append_query`."""
    return read_batches(spark, os.path.join(out_dir, "lines"))


# Order fulfilment -------------------------------------------------------------------

# One row per order (without shipment_id) and per shipment (without header).
ARRIVALS = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("shipment_id", T.LongType()), T.StructField("shipped_at", T.TimestampType()),
    T.StructField("header", T.StructType([
        T.StructField("changed_at", T.TimestampType()), T.StructField("status_code", T.StringType()), T.StructField("ordered_at", T.TimestampNTZType())])),
])


def _once_each(arrivals: DataFrame) -> DataFrame:
    """Each order in its latest state and each shipment once, whatever order they came in."""
    return arrivals.groupBy("order_id", "shipment_id").agg(F.min("shipped_at").alias("shipped_at"), F.max("header").alias("header"))


def fulfilment_query(
    sale_orders: DataFrame, shipments: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start collecting orders and their shipments, two streams of which either may come first.

    A shipment can follow its order after any time, so nothing may be forgotten and
    a stream-stream join would keep all rows in its state.  Instead every micro-batch
    only adds its own rows to ``out_dir/arrivals``, and
    :func:`read_fulfilment` matches them when somebody asks.
    """
    header = F.struct(F.coalesce("modified_at", "created_at").alias("changed_at"), "status_code", "ordered_at")
    arrivals = sale_orders.select("order_id", header.alias("header")).unionByName(
        shipments.select("order_id", "shipment_id", F.col("created_at").alias("shipped_at")), allowMissingColumns=True)

    def write(batch: DataFrame, number: int) -> None:
        add_to_history(batch.select(*ARRIVALS.names), os.path.join(out_dir, "arrivals"), number, _once_each)

    return _start(arrivals, write, checkpoint, available_now)


def read_fulfilment(spark: SparkSession, out_dir: str, late_hours: int = 72) -> DataFrame:
    """Every order so far with its shipments: ``waiting`` without one, ``late`` if the first came after more than ``late_hours``, else ``on_time``.

    An order that came several times counts in its latest state, a shipment once;
    shipments whose order hasn't come give no row.
    """
    arrivals = os.path.join(out_dir, "arrivals")
    batches = max(finished_batches(spark, os.path.join(arrivals, "level-0")), default=-1) + 1
    orders = _once_each(read_history(spark, arrivals, ARRIVALS, batches)).groupBy("order_id").agg(
        F.max("header").alias("header"), F.count("shipment_id").alias("shipments"), F.min("shipped_at").alias("shipped_at"))
    deadline = F.col("header.ordered_at") + F.make_dt_interval(hours=F.lit(late_hours))
    fulfilment = F.when(F.col("shipments") == 0, "waiting").when(utc_wall_clock("shipped_at") > deadline, "late").otherwise("on_time")
    return orders.where("header is not null").select("order_id", "header.status_code", "shipments", "shipped_at", fulfilment.alias("fulfilment"))
