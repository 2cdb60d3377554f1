"""Declared schemas of the raw extracts and a reader that enforces them.

Every extract is read with its explicit schema, so a file whose columns drift
fails at read time instead of producing silently mistyped rows.  Money is
exact decimal, business wall-clock times are ``timestamp_ntz`` and audit
times are UTC ``timestamp``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LONG = T.LongType()
STR = T.StringType()
BOOL = T.BooleanType()
DATE = T.DateType()
TS = T.TimestampType()
TS_NTZ = T.TimestampNTZType()


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _schema(*cols: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, nullable) for name, dtype, nullable in cols])


# (column, type, nullable).  Nullable columns are the ones the extracts
# declare optional; every other column is required.
SCHEMAS: dict[str, T.StructType] = {
    "countries": _schema(
        ("country_id", LONG, False),
        ("iso_code", STR, False),
        ("country_name", STR, False),
        ("currency_code", STR, False),
        ("currency_symbol", STR, False),
        ("tax_rate", dec(6, 4), False),
        ("active", BOOL, False),
    ),
    "web_sites": _schema(
        ("site_id", LONG, False),
        ("site_code", STR, False),
        ("brand_name", STR, False),
        ("brand_status", STR, False),
        ("country_id", LONG, False),
        ("currency_code", STR, False),
        ("language_code", STR, False),
        ("domain", STR, False),
        ("config_json", STR, True),
        ("status", STR, False),
        ("started_on", DATE, False),
        ("created_at", TS, False),
    ),
    "fx_rates": _schema(
        ("rate_id", LONG, False),
        ("base_currency", STR, False),
        ("quote_currency", STR, False),
        ("rate", dec(14, 6), False),
        ("valid_from", DATE, False),
        ("valid_to", DATE, True),
        ("source", STR, False),
    ),
    "base_products": _schema(
        ("product_id", LONG, False),
        ("product_code", STR, False),
        ("product_name", STR, False),
        ("category", STR, False),
        ("usage_type", STR, False),
        ("unit", STR, False),
        ("active", BOOL, False),
        ("created_at", TS, False),
        ("modified_at", TS, True),
    ),
    "import_lines": _schema(
        ("import_line_id", LONG, False),
        ("import_id", LONG, False),
        ("supplier_code", STR, False),
        ("supplier_country", STR, False),
        ("local_currency", STR, False),
        ("ordered_on", DATE, False),
        ("arrived_on", DATE, True),
        ("lot_code", STR, False),
        ("product_code", STR, False),
        ("quantity", dec(14, 2), False),
        ("unit_cost_usd", dec(14, 4), False),
        ("subtotal_usd", dec(16, 4), False),
        ("fx_rate", dec(14, 6), False),
        ("unit_cost_local", dec(14, 4), False),
        ("subtotal_local", dec(16, 4), False),
        ("lot_expires_on", DATE, True),
        ("created_at", TS, False),
    ),
    "import_charges": _schema(
        ("charge_id", LONG, False),
        ("import_id", LONG, False),
        ("charge_type", STR, False),
        ("is_percentage", BOOL, False),
        ("type_value", dec(14, 4), False),
        ("local_currency", STR, False),
        ("fx_rate", dec(14, 6), False),
        ("local_amount", dec(14, 4), False),
        ("created_at", TS, False),
    ),
    "stock_movements": _schema(
        ("movement_id", LONG, False),
        ("lot_code", STR, False),
        ("movement_type", STR, False),
        ("origin", STR, False),
        ("quantity", dec(14, 2), False),
        ("reference", STR, True),
        ("note", STR, True),
        ("moved_at", TS_NTZ, False),
    ),
    "listings": _schema(
        ("listing_id", LONG, False),
        ("retail_product_id", LONG, False),
        ("site_id", LONG, False),
        ("brand_name", STR, False),
        ("commercial_name", STR, False),
        ("product_code", STR, True),
        ("active", BOOL, False),
        ("created_at", TS, False),
    ),
    "sale_orders": _schema(
        ("order_id", LONG, False),
        ("order_code", STR, False),
        ("site_id", LONG, False),
        ("customer_id", LONG, False),
        ("address_id", LONG, False),
        ("currency_code", STR, False),
        ("status_code", STR, False),
        ("ordered_at", TS_NTZ, False),
        ("gross_total", dec(16, 4), False),
        ("tax_total", dec(16, 4), False),
        ("cost_total", dec(16, 4), False),
        ("net_total", dec(16, 4), False),
        ("notes", STR, True),
        ("created_at", TS, False),
        ("modified_at", TS, True),
    ),
    "order_lines": _schema(
        ("line_id", LONG, False),
        ("order_id", LONG, False),
        ("listing_id", LONG, False),
        ("quantity", dec(14, 2), False),
        ("unit_price_local", dec(16, 4), False),
        ("subtotal_local", dec(16, 4), False),
        ("created_at", TS, False),
        ("modified_at", TS, True),
    ),
    "order_costs": _schema(
        ("cost_id", LONG, False),
        ("order_id", LONG, False),
        ("cost_type", STR, False),
        ("amount", dec(16, 4), False),
        ("created_at", TS, False),
    ),
    "shipments": _schema(
        ("shipment_id", LONG, False),
        ("order_id", LONG, False),
        ("courier_name", STR, False),
        ("waybill_code", STR, False),
        ("courier_cost_local", dec(16, 4), False),
        ("currency_code", STR, False),
        ("created_at", TS, False),
    ),
}

TABLE_NAMES = tuple(SCHEMAS)

# Tables of the retail system that single jobs look things up in; they are not part of the extracts.
LOOKUP_SCHEMAS: dict[str, T.StructType] = {
    "couriers": _schema(
        ("courier_id", LONG, False),
        ("courier_name", STR, False),
        ("country_id", LONG, False),
        ("service_level", STR, False),
        ("active", BOOL, False),
        ("created_at", TS, False),
    ),
    "price_history": _schema(
        ("price_id", LONG, False),
        ("listing_id", LONG, False),
        ("currency_code", STR, False),
        ("price", dec(16, 4), False),
        ("valid_from", DATE, False),
        ("valid_to", DATE, True),
        ("created_at", TS, False),
    ),
    "customer_addresses": _schema(
        ("address_id", LONG, False),
        ("customer_id", LONG, False),
        ("country_id", LONG, False),
        ("alias", STR, False),
        ("city", STR, False),
        ("postal_code", STR, True),
        ("is_default", BOOL, False),
        ("active", BOOL, False),
        ("created_at", TS, False),
    ),
}


def required_columns(table: str) -> list[str]:
    """Columns the declared schema marks as never NULL."""
    return [f.name for f in SCHEMAS[table].fields if not f.nullable]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one extract with its declared schema (nullable as declared)."""
    schema = SCHEMAS.get(name) or LOOKUP_SCHEMAS[name]
    # Parquet readers treat every column as nullable; the declared
    # nullability is enforced by the checks, not by the reader.
    relaxed = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
    return spark.read.schema(relaxed).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the extracts of one folder: ``Tables(spark, d).order_lines``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS or name in LOOKUP_SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)
