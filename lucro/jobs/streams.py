"""Runnable streaming jobs: each runs its stream over the extract until it is
consumed (``availableNow``) and returns the final rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lucro.session import scratch_path
from lucro.sources.tables import Tables, table_path
from lucro.streaming import jobs as streaming


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stock_posting_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or scratch_path(spark, "stock-posting")
    t = Tables(spark, data_dir)
    requests = streaming.read_stream(
        spark, table_path(data_dir, "stock_movements"), "stock_movements",
        bytes_per_trigger=streaming.POSTING_BYTES_PER_TRIGGER,
    )
    _run(streaming.stock_posting_query(requests, t.import_lines, os.path.join(work, "out"), os.path.join(work, "checkpoint")))
    return streaming.read_decisions(spark, os.path.join(work, "out"))


def daily_sales_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or scratch_path(spark, "daily-sales")
    t = Tables(spark, data_dir)
    lines = streaming.read_stream(spark, table_path(data_dir, "order_lines"), "order_lines")
    _run(streaming.daily_sales_query(lines, t.sale_orders, os.path.join(work, "out"), os.path.join(work, "checkpoint")))
    return streaming.read_daily(spark, os.path.join(work, "out"))


def statics(t: Tables) -> dict[str, DataFrame]:
    names = ["sale_orders", "web_sites", "countries", "listings", "shipments", "fx_rates", "base_products", "import_lines"]
    return {n: t.get(n) for n in names}


def mart_incremental_append(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    work = work_dir or scratch_path(spark, "mart-append")
    t = Tables(spark, data_dir)
    lines = streaming.read_stream(spark, table_path(data_dir, "order_lines"), "order_lines")
    out = os.path.join(work, "out")
    _run(streaming.mart_append_query(lines, statics(t), out, os.path.join(work, "checkpoint")))
    return streaming.read_appended_lines(spark, out).select(
        "line_id", "order_code", "order_date", "revenue_usd", "total_cost_usd", "margin_usd", "margin_pct"
    )


def order_fulfilment_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None, late_hours: int = 72) -> DataFrame:
    """Orders shipped on time, shipped late or still waiting, from orders and shipments that both arrive as streams."""
    work = work_dir or scratch_path(spark, "order-fulfilment")
    sides = [streaming.read_stream(spark, table_path(data_dir, name), name) for name in ("sale_orders", "shipments")]
    _run(streaming.fulfilment_query(*sides, os.path.join(work, "out"), os.path.join(work, "checkpoint")))
    return streaming.read_fulfilment(spark, os.path.join(work, "out"), late_hours)
