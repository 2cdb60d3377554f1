"""Load jobs: publish the fact table, audit loads, ingest extracts, publish views.

Output folders live under the cluster's shared folder (``spark.checkpoint.dir``)
unless the caller passes its own.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lucro.jobs.sales import build_mart, read_mart, sales_fact
from lucro.operators.merge import union_all
from lucro.plans import changes, inventory, orders, reports
from lucro.plans.fx import corrected_rates
from lucro.plans.sales import LINE_COLUMNS, MART_COLUMNS, STUB_COLUMNS, unify_sales, unify_sales_stub
from lucro.session import scratch_path
from lucro.sources import ingest, publish
from lucro.sources.tables import SCHEMAS, Tables

MODULE = "unification"
MART_TABLE = "unified_sales"


def by_month(lines: DataFrame) -> DataFrame:
    """Fact lines with the columns by which the published fact is partitioned."""
    return lines.withColumn("has_rate", F.col("fx_rate").isNotNull()).withColumn("order_month", F.trunc("order_date", "month"))


def load_mart(
    spark: SparkSession, data_dir: str, root: str, log_path: str, fx_rates: DataFrame | None = None
) -> dict:
    """Build the fact table once and publish it as a new version, with its load reports.

    * writes all lines partitioned by whether they have a rate and by order
      month, beside earlier versions, and publishes them only after the write
      succeeded; without a rated line nothing is published and the previous
      version stays;
    * derives both reports under ``root/_reports`` from the written files: the
      lines left out for lack of a rate, and repeated (order code, product
      code) pairs;
    * appends one load-log row (or an error row, then re-raises).

    ``fx_rates`` replaces the extract's rates.
    """
    lines = by_month(build_mart(Tables(spark, data_dir), keep_unrated=True, fx_rates=fx_rates))
    version, result = publish.new_version(), {}

    def write_fact() -> int:
        result["version"], rows = publish.publish(
            lines, root, ["has_rate", "order_month"], counted="has_rate", version=version)
        return rows

    result["rows"] = publish.audited(spark, log_path, MODULE, MART_TABLE, "build and publish unified sales", write_fact)
    written = spark.read.schema(lines.schema).parquet(publish.version_path(root, version))
    result["reports"] = os.path.join(root, "_reports", version)
    written.where("not has_rate").select("line_id", "order_code", "currency_code", "order_date") \
        .write.parquet(os.path.join(result["reports"], "lines_without_rate"))
    orders.repeated_products(written).write.parquet(os.path.join(result["reports"], "repeated_order_product"))
    return result


def unify_sales_mart(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build, publish and log the fact table; return the published rows."""
    root = root or scratch_path(spark, "unified-sales")
    load_mart(spark, data_dir, root, os.path.join(root, "_load_log"))
    seen = read_mart(spark, root)
    if seen is None:
        return build_mart(Tables(spark, data_dir)).select(*MART_COLUMNS).limit(0)
    return seen.select(*MART_COLUMNS)


def unify_sales_mart_stub(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the lookup-free fact as a full refresh and return the published rows.

    An empty build keeps the previous version; product codes (commercial
    names) longer than the fact's 20-character code are written to
    ``root/_reports/<version>/long_product_codes``; one load-log row is
    appended.
    """
    root = root or scratch_path(spark, "unified-sales-stub")
    t = Tables(spark, data_dir)
    fact = unify_sales_stub(t.order_lines, t.sale_orders, t.web_sites, t.countries, t.listings, t.shipments).select(
        *STUB_COLUMNS
    )
    result: dict = {}

    def write_fact() -> int:
        result["version"], rows = publish.publish(fact, root)
        return rows

    publish.audited(spark, os.path.join(root, "_load_log"), MODULE, MART_TABLE, "full refresh without lookups", write_fact)
    seen = publish.read_published(spark, root)
    if seen is None:
        return fact.limit(0)
    long_codes = seen.where(F.length("product_code") > 20).select(
        "line_id", "product_code", F.length("product_code").alias("length")
    )
    long_codes.write.mode("errorifexists").parquet(
        os.path.join(root, "_reports", result["version"] or f"empty-{uuid.uuid4().hex[:12]}", "long_product_codes")
    )
    return seen.select(*STUB_COLUMNS)


def stock_posting_batch(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Decide the movement requests, append the accepted ones to a ledger copy and
    write the rejected ones with their reason; return the decisions.

    Decisions are written once (``decisions``); the accepted ledger rows
    (``ledger``) and the rejects (``rejected``) are derived from that file,
    so the fold runs a single time.
    """
    work = work_dir or scratch_path(spark, "stock-posting")
    t = Tables(spark, data_dir)
    decisions_path = os.path.join(work, "decisions")
    inventory.stock_posting_batch(t.import_lines, t.stock_movements).write.mode("errorifexists").parquet(decisions_path)
    decided = spark.read.parquet(decisions_path)
    requests = inventory.distinct_movements(t.stock_movements)
    accepted = requests.join(decided.where(F.col("status") == inventory.ACCEPTED).select("movement_id"), "movement_id", "left_semi")
    accepted.write.mode("append").parquet(os.path.join(work, "ledger"))
    rejected = requests.join(
        decided.where(F.col("status") != inventory.ACCEPTED).select("movement_id", F.col("status").alias("reason")),
        "movement_id",
    )
    rejected.write.mode("append").parquet(os.path.join(work, "rejected"))
    return decided


def opening_receipts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Post opening receipts for lots without one and return those of this run.

    They are appended to the ledger folder under ``work_dir``, with movement
    ids above all so far.  Receipts that earlier runs appended there count, so
    running again adds nothing.
    """
    from lucro.operators.numbering import next_id, number_rows

    work = work_dir or scratch_path(spark, "opening-receipts")
    t = Tables(spark, data_dir)
    path, schema = os.path.join(work, "ledger"), SCHEMAS["stock_movements"]
    columns = ["movement_id", "lot_code", "movement_type"]
    posted = t.stock_movements.select(*columns).unionByName(publish.read_appended(spark, path, schema).select(*columns))
    receipts = inventory.opening_receipts(t.import_lines, posted)
    numbered = number_rows(receipts, ["lot_code"], "movement_id", start=next_id(posted, "movement_id"))
    ledger_rows = numbered.select(
        "movement_id", "lot_code", "movement_type", "origin", "quantity",
        F.lit(None).cast("string").alias("reference"), F.lit(None).cast("string").alias("note"), "moved_at",
    )
    written = scratch_path(spark, "receipts-of-run")
    ledger_rows.write.parquet(written)
    added = spark.read.schema(schema).parquet(written)
    added.write.mode("append").parquet(path)
    return added.select("lot_code", "movement_type", "origin", "quantity", "moved_at")


def mart_refresh_publish(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish a fresh fact version and return what readers now see."""
    root = root or scratch_path(spark, "unified-sales")
    load_mart(spark, data_dir, root, os.path.join(root, "_load_log"))
    seen = read_mart(spark, root)
    if seen is None:
        return spark.createDataFrame([], "line_id long, order_code string, revenue_usd decimal(16,4), margin_usd decimal(16,4)")
    return seen.select("line_id", "order_code", "revenue_usd", "margin_usd")


def fx_restatement(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the fact with corrected exchange rates and return the lines that it changes.

    The fact is published as it stands, then anew with the corrections.  Only
    lines of sites whose currency has a correction can differ, so only those
    are compared.
    """
    root = root or scratch_path(spark, "unified-sales")
    t = Tables(spark, data_dir)
    log, versions = os.path.join(root, "_load_log"), []
    for rates in (None, corrected_rates(t.fx_rates)):
        published = load_mart(spark, data_dir, root, log, fx_rates=rates)["version"]
        # A fact without lines isn't published, and readers then still see an older one.
        versions.append(read_mart(spark, root) if published else build_mart(t).limit(0))
    corrected = t.fx_rates.groupBy(F.col("quote_currency").alias("currency_code"), "valid_from").count().where("count > 1")
    values = ["fx_rate", "revenue_usd", "margin_usd"]
    old, new = (
        lines.join(corrected, "currency_code", "left_semi").select(
            "line_id", F.col("order_date").alias(f"{side}_date"), *[F.col(c).alias(f"{side}_{c}") for c in values])
        for side, lines in zip(("old", "new"), versions)
    )
    change = F.when(F.col("old_fx_rate").isNull(), "added").when(F.col("new_fx_rate").isNull(), "removed").otherwise("restated")
    return old.join(new, "line_id", "full").where("not old_fx_rate <=> new_fx_rate").select(
        "line_id", F.coalesce("old_date", "new_date").alias("order_date"), change.alias("change"),
        *[f"{side}_{c}" for c in values for side in ("old", "new")])


def apply_changes(t: Tables, root: str, log_path: str, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Bring the published fact up to date from one batch of order lines and headers; return the lines that changed.

    ``lines`` and ``orders`` have the columns of ``order_lines`` and
    ``sale_orders`` and ``deleted``.  The extracts ``t`` may hold the batch
    already or not yet.  Only lines that the batch can alter are computed, and
    only order months in which a line differs are written again, as a new version;
    if anything fails, readers keep the old one.  A batch that changes nothing
    publishes nothing.  One load-log row is appended with the number of changes.
    """
    spark, result = t.spark, {}

    def update() -> int:
        mart = publish.read_published(spark, root)
        if mart is None:
            raise FileNotFoundError(f"no sales fact is published at {root}")
        mart = mart.withColumn("has_rate", F.col("has_rate").cast("boolean"))
        ids = publish.staged(changes.touched_lines(t.order_lines, mart, lines, orders), "touched-lines")
        sold = t.order_lines.select(*LINE_COLUMNS)
        now = publish.staged(changes.with_changes(sold.join(ids, "line_id", "left_semi"), lines, "line_id"), "lines-after")
        needed = now.select("order_id").distinct()
        headers, shipments = (x.join(needed, "order_id", "left_semi") for x in (
            changes.with_changes(t.sale_orders, orders, "order_id"), t.shipments))
        fresh = publish.staged(by_month(unify_sales(
            now, headers, t.web_sites, t.countries, t.listings, shipments, t.fx_rates, t.base_products, t.import_lines,
            keep_unrated=True)).select(*mart.columns), "fact-lines-after")
        found = publish.staged(changes.line_changes(ids, mart, fresh), "fact-changes")
        result["changes"] = found.where("change is not null")

        months = found.select(F.explode(F.filter(F.array(
            F.when(F.col("was_held"), publish.part_value("old_month")), F.when(F.col("is_held"), publish.part_value("new_month"))),
            lambda m: m.isNotNull())).alias("month")).distinct()
        months = [r.month for r in months.collect()]
        if months:
            replaces = None
            if publish.can_replace_parts(spark, root):
                mart, fresh = (rows.where(publish.part_value("order_month").isin(months)) for rows in (mart, fresh))
                replaces = ("order_month", months)
            publish.publish(changes.with_fresh_lines(mart, found, fresh), root, ["has_rate", "order_month"], keep_on_empty=False,
                            counted="has_rate", replaces=replaces, gathered=True)
        return result["changes"].count()

    publish.audited(spark, log_path, MODULE, MART_TABLE, "apply changed orders", update)
    return result["changes"].select("line_id", "change", "revenue_usd", "total_cost_usd", "margin_usd")


def reconcile_mart(t: Tables, mart: DataFrame, out_dir: str) -> DataFrame:
    """Account for every order line in a sales fact: lines and amounts per currency and outcome.

    Every line that isn't loaded as it should be is written to ``out_dir`` with its
    outcome (:func:`lucro.plans.changes.line_outcomes`).
    """
    outcomes = publish.staged(changes.line_outcomes(
        t.order_lines, t.sale_orders, t.web_sites, t.countries, t.listings, t.fx_rates, mart), "line-outcomes")
    outcomes.where("outcome <> 'loaded'").write.parquet(out_dir)
    return changes.outcome_totals(outcomes)


DASHBOARD = {
    "category_profitability": reports.category_profitability,
    "brand_effectiveness": reports.brand_effectiveness,
    "country_margin": reports.country_margin,
    "product_buy_vs_sell": reports.product_buy_vs_sell,
    "top_sites_by_margin": reports.top_sites_by_margin,
    "logistics_efficiency": reports.logistics_efficiency,
}


def write_dashboard(mart: DataFrame, folder: str) -> DataFrame:
    """Write each dashboard report over the fact as a table in ``folder``; rows and revenue of each."""
    spark, totals = mart.sparkSession, []
    for name, report in DASHBOARD.items():
        rows, path = report(mart), os.path.join(folder, name)
        rows.write.parquet(path)
        totals.append(spark.read.schema(rows.schema).parquet(path).agg(
            F.lit(name).alias("report"), F.count("*").alias("rows"),
            F.coalesce(F.sum("revenue_usd"), F.lit(0)).cast("decimal(36,2)").alias("revenue_usd")))
    return union_all(*totals)


def dashboard_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the fact, then write every dashboard report from that version alone.

    To write the reports again without a new fact, call :func:`write_dashboard`
    with :func:`lucro.jobs.sales.read_mart`.
    """
    root = root or scratch_path(spark, "unified-sales")
    load_mart(spark, data_dir, root, os.path.join(root, "_load_log"))
    mart = read_mart(spark, root)
    if mart is None:
        mart = build_mart(Tables(spark, data_dir)).limit(0)
    return write_dashboard(mart, os.path.join(root, "_dashboard", publish.new_version()))


def load_audit_log(spark: SparkSession, data_dir: str, log_path: str | None = None) -> DataFrame:
    """Run the fact load as module 'unification' and return the log rows it appended."""
    root = scratch_path(spark, "unified-sales")
    log_path = log_path or os.path.join(root, "_load_log")
    load_mart(spark, data_dir, root, log_path)
    return publish.read_log(spark, log_path).withColumn("rows_affected", F.expr("try_cast(rows_affected as int)"))


def ingest_raw_extracts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest every extract into clean and rejected tables; one statistics row per table."""
    return ingest.ingest_raw_extracts(spark, data_dir, out_dir or scratch_path(spark, "ingest"))


VIEWS = {
    "vw_category_profitability": reports.category_profitability,
    "vw_brand_effectiveness": reports.brand_effectiveness,
    "vw_country_margin": reports.country_margin,
    "vw_product_buy_vs_sell": reports.product_buy_vs_sell,
}


def register_report_views(spark: SparkSession, mart: DataFrame, mart_view: str = "unified_sales") -> list[str]:
    """Register the fact table and the four KPI reports as session views for SQL clients."""
    mart.createOrReplaceTempView(mart_view)
    for name, fn in VIEWS.items():
        fn(spark.table(mart_view)).createOrReplaceTempView(name)
    return [mart_view, *VIEWS]


def report_views(spark: SparkSession, data_dir: str, mart_dir: str | None = None) -> DataFrame:
    """Publish the KPI views over the fact table and list them with their row counts, read through SQL.

    The views read the fact published at ``mart_dir``, or one built and written for them.
    """
    mart = sales_fact(spark, data_dir, mart_dir).select(*MART_COLUMNS)
    names = register_report_views(spark, mart if mart_dir else publish.staged(mart, "viewed-sales"))
    parts = [spark.sql(f"SELECT '{n}' AS view_name, COUNT(*) AS row_count FROM {n}") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
