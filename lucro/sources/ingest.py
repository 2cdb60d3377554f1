"""Ingest raw extracts: explicit schema, collapse re-deliveries, reject rule breakers.

One pass per table groups identical rows (so copies are counted, not kept)
and tags each distinct row with the first rule it breaks; a single
partitioned write then stores clean and rejected rows side by side.  The
statistics are read back from the written files.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lucro.sources.tables import SCHEMAS, required_columns, table_path

# Text widths enforced at ingest, in characters.
INGEST_WIDTHS: dict[str, dict[str, int]] = {
    "countries": {"iso_code": 2, "currency_code": 3},
    "web_sites": {"currency_code": 3},
    "fx_rates": {"base_currency": 3, "quote_currency": 3},
    "base_products": {"product_code": 20},
    "import_lines": {"product_code": 20, "local_currency": 3},
    "import_charges": {"local_currency": 3},
    "listings": {"product_code": 20, "commercial_name": 180},
    "sale_orders": {"order_code": 40, "notes": 300, "currency_code": 3},
    "shipments": {"currency_code": 3},
}

# Sign rules enforced at ingest.
INGEST_SIGNS: dict[str, list[tuple[str, str]]] = {
    "order_lines": [("order_lines.quantity <= 0", "quantity <= 0")],
    "stock_movements": [("stock_movements.quantity <= 0", "quantity <= 0")],
    "fx_rates": [("fx_rates.rate <= 0", "rate <= 0")],
}


def first_broken_rule(table: str) -> Column:
    """Name of the first rule a row breaks, NULL when it breaks none."""
    rule = F.lit(None).cast("string")
    checks: list[tuple[str, Column]] = []
    checks += [(f"{table}.{c} is null", F.col(c).isNull()) for c in required_columns(table)]
    checks += [(name, F.expr(cond)) for name, cond in INGEST_SIGNS.get(table, [])]
    checks += [
        (f"{table}.{c} longer than {w}", F.length(F.col(c)) > w) for c, w in INGEST_WIDTHS.get(table, {}).items()
    ]
    for name, broken in reversed(checks):
        rule = F.when(F.coalesce(broken, F.lit(False)), F.lit(name)).otherwise(rule)
    return rule


def read_strict(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one extract with its declared schema; a missing file is an error."""
    path = table_path(data_dir, table)
    try:
        return spark.read.schema(SCHEMAS[table]).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(path) from err


def _ingested(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """All rows of an ingested table.  The schema is given, since an empty extract leaves no file to read it from."""
    schema = T.StructType([*SCHEMAS[table].fields, T.StructField("_copies", T.LongType()),
                           T.StructField("_rule", T.StringType()), T.StructField("_status", T.StringType())])
    return spark.read.schema(schema).parquet(os.path.join(out_dir, table))


def ingest_table(spark: SparkSession, data_dir: str, table: str, out_dir: str) -> DataFrame:
    """Write clean and rejected rows of one extract under ``out_dir/<table>``
    (which must not exist yet); return its ingest statistics."""
    df = read_strict(spark, data_dir, table)
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    tagged = grouped.withColumn("_rule", first_broken_rule(table)).withColumn(
        "_status", F.when(F.col("_rule").isNull(), "clean").otherwise("rejected")
    )
    target = os.path.join(out_dir, table)
    tagged.write.mode("errorifexists").partitionBy("_status").parquet(target)
    written = _ingested(spark, out_dir, table)
    return written.agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("duplicates"),
        F.count_if(F.col("_status") == "rejected").cast("long").alias("rejected"),
    ).withColumn("rows_kept", F.col("rows_read") - F.col("duplicates") - F.col("rejected"))


def ingest_raw_extracts(spark: SparkSession, data_dir: str, out_dir: str, tables=tuple(SCHEMAS)) -> DataFrame:
    """Ingest every extract into ``out_dir``; one statistics row per table."""
    stats = [ingest_table(spark, data_dir, t, out_dir) for t in tables]
    out = stats[0]
    for s in stats[1:]:
        out = out.unionByName(s)
    return out


def clean_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The clean rows of an ingested table, one per distinct row."""
    return _ingested(spark, out_dir, table).where(F.col("_status") == "clean").drop(
        "_copies", "_rule", "_status"
    )


def rejected_rows(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Rejected rows of an ingested table with the rule each broke."""
    return _ingested(spark, out_dir, table).where(F.col("_status") == "rejected").drop(
        "_copies", "_status"
    ).withColumnRenamed("_rule", "rule")
