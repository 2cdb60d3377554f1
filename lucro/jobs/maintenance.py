"""Runnable table-maintenance jobs over the extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lucro.operators import merge
from lucro.operators.numbering import number_rows
from lucro.sources.tables import Tables

CODE_PREFIX = "NP-"
CODE_DIGITS = 7


def assign_surrogate_keys(spark: SparkSession, data_dir: str, start: int = 1000) -> DataFrame:
    """Ids ``start + rank`` for the distinct order codes, in binary code order."""
    return merge.assign_surrogate_keys(Tables(spark, data_dir).sale_orders, "order_code", "new_id", start)


def product_attributes_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage type, unit and category of each product as attribute rows."""
    bp = Tables(spark, data_dir).base_products
    return merge.unpivot_attributes(bp, ["product_code"], ["usage_type", "unit", "category"])


PRODUCT_TABLE_COLUMNS = [
    ("product_code", "string"), ("product_name", "string"), ("category", "string"), ("usage_type", "string"),
    ("unit", "string"), ("active", "boolean"), ("created_at", "timestamp"), ("modified_at", "timestamp"),
]


def append_with_defaults(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Product rows shaped for the product table: active true, created now, not modified."""
    bp = Tables(spark, data_dir).base_products.select("product_code", "product_name", "category")
    created = F.lit(as_of).cast("timestamp") if as_of else F.current_timestamp()
    shaped = merge.append_with_defaults(bp, PRODUCT_TABLE_COLUMNS, {"active": F.lit(True), "created_at": created})
    return shaped.select("product_code", "product_name", "category", "active", "modified_at")


def padded_code(prefix: str, n, digits: int):
    """``prefix`` + ``n`` left-padded with zeros; numbers wider than ``digits`` fail the run."""
    too_wide = F.length(n.cast("string")) > digits
    code = F.concat(F.lit(prefix), F.lpad(n.cast("string"), digits, "0"))
    return F.when(too_wide, F.raise_error(F.concat(F.lit("number too wide for a code: "), n.cast("string")))).otherwise(
        code
    )


def product_code_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes NP-0000001, NP-0000002, ... for the product names in product id order."""
    bp = Tables(spark, data_dir).base_products.select("product_id", "product_name")
    numbered = number_rows(bp, ["product_id"], "n")
    return numbered.select("product_name", "n", padded_code(CODE_PREFIX, F.col("n"), CODE_DIGITS).alias("code"))
