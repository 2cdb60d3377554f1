"""Constraint checks over the extracts, returned as violation rows.

The source databases rejected bad rows at insert time; here each declared
constraint becomes a job that reports what breaks it.  Unique and foreign
key checks are grouped aggregates or anti joins on the key (one shuffle of
the key columns); value rules and NULL checks are a single pass per table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lucro.functions.text import is_json_object, json_object_keys_sorted
from lucro.sources.tables import required_columns

# Declared unique keys, checked besides each table's first column.
UNIQUE_KEYS: dict[str, list[list[str]]] = {
    "countries": [["iso_code"]],
    "web_sites": [["site_code"], ["domain"]],
    "fx_rates": [["quote_currency", "valid_from"]],
    "base_products": [["product_code"]],
    "import_lines": [["lot_code"]],
    "listings": [["retail_product_id", "site_id"]],
    "sale_orders": [["order_code"]],
    "order_lines": [],
    "shipments": [["waybill_code"]],
    "stock_movements": [],
}

# (child table, child column, parent table, parent column)
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("web_sites", "country_id", "countries", "country_id"),
    ("listings", "site_id", "web_sites", "site_id"),
    ("listings", "product_code", "base_products", "product_code"),
    ("sale_orders", "site_id", "web_sites", "site_id"),
    ("order_lines", "order_id", "sale_orders", "order_id"),
    ("order_lines", "listing_id", "listings", "listing_id"),
    ("order_costs", "order_id", "sale_orders", "order_id"),
    ("shipments", "order_id", "sale_orders", "order_id"),
    ("import_lines", "product_code", "base_products", "product_code"),
    ("import_charges", "import_id", "import_lines", "import_id"),
    ("stock_movements", "lot_code", "import_lines", "lot_code"),
]

# Declared value rules: (table, rule name, SQL condition).  A rule fails
# only when its condition is FALSE; NULL passes.  The JSON-shape rule is
# evaluated with :func:`is_json_object`.
JSON_RULE = "web_sites.config_json is a JSON object"
VALUE_RULES: list[tuple[str, str, str]] = [
    ("fx_rates", "fx_rates.rate > 0", "rate > 0"),
    ("import_lines", "import_lines.quantity > 0", "quantity > 0"),
    ("import_lines", "import_lines.unit_cost_usd >= 0", "unit_cost_usd >= 0"),
    ("order_lines", "order_lines.quantity > 0", "quantity > 0"),
    ("stock_movements", "stock_movements.quantity > 0", "quantity > 0"),
    ("import_charges", "import_charges.type_value >= 0", "type_value >= 0"),
    ("web_sites", "web_sites.status in (activo, cerrado, mantenimiento)",
     "status IN ('activo', 'cerrado', 'mantenimiento')"),
    ("web_sites", "web_sites.brand_status in (activa, inactiva)", "brand_status IN ('activa', 'inactiva')"),
    ("web_sites", JSON_RULE, "config_json"),
]


def _rule_condition(name: str, cond: str) -> Column:
    return is_json_object(cond) if name == JSON_RULE else F.expr(cond)


# (table, column, width, trimmed) width checks, in characters.
WIDTH_CHECKS: list[tuple[str, str, int, bool]] = [
    ("listings", "commercial_name", 180, False),
    ("listings", "commercial_name", 20, True),
    ("sale_orders", "order_code", 40, False),
    ("sale_orders", "notes", 300, False),
    ("base_products", "product_code", 20, False),
    ("base_products", "product_name", 160, False),
    ("countries", "iso_code", 2, False),
]


def _as_text(cols: Sequence[str]) -> Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def check_unique(tables: Mapping[str, DataFrame], keys: Mapping[str, list[list[str]]] = UNIQUE_KEYS) -> DataFrame:
    """Key values held by more than one row (exact copies included); NULL keys are skipped."""
    parts = []
    for name, extra in keys.items():
        df = tables[name]
        for cols in [[df.columns[0]], *extra]:
            not_null = F.lit(True)
            for c in cols:
                not_null = not_null & F.col(c).isNotNull()
            g = df.where(not_null).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
            parts.append(g.select(
                F.lit(name).alias("table_name"), F.lit("|".join(cols)).alias("key_name"),
                _as_text(cols).alias("key_value"), "rows",
            ))
    return _union(parts)


def check_foreign_keys(tables: Mapping[str, DataFrame], refs=FOREIGN_KEYS) -> DataFrame:
    """Child values that match no parent row, with the number of child rows carrying each.

    Child rows are counted per value before the anti join (a partial
    aggregate on every map task), so a value carried by a third of the child
    rows reaches the join as one row, and the join compares distinct values
    only.
    """
    parts = []
    for child, col, parent, pcol in refs:
        c = tables[child].select(F.col(col).alias("_v")).where(F.col("_v").isNotNull())
        per_value = c.groupBy("_v").agg(F.count(F.lit(1)).alias("rows"))
        p = tables[parent].select(F.col(pcol).alias("_v")).distinct()
        orphans = per_value.join(p, "_v", "left_anti")
        parts.append(orphans.select(
            F.lit(child).alias("child_table"), F.lit(col).alias("fk_name"),
            F.col("_v").cast("string").alias("fk_value"), "rows",
        ))
    return _union(parts)


def check_rules(tables: Mapping[str, DataFrame], rules=VALUE_RULES) -> DataFrame:
    """(table, row id, rule) for every row whose rule evaluates to FALSE; one pass per table."""
    by_table: dict[str, list[tuple[str, Column]]] = {}
    for table, name, cond in rules:
        by_table.setdefault(table, []).append((name, _rule_condition(name, cond)))
    parts = []
    for table, named in by_table.items():
        df = tables[table]
        failing = F.array_compact(F.array(*[F.when(~cond, F.lit(name)) for name, cond in named]))
        rows = df.select(F.col(df.columns[0]).cast("long").alias("row_id"), F.explode(failing).alias("rule"))
        parts.append(rows.select(F.lit(table).alias("table_name"), "row_id", "rule").distinct())
    return _union(parts)


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table, column, NULL count) for required columns holding NULLs; one pass per table."""
    parts = []
    for table, df in tables.items():
        req = required_columns(table)
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in req])
        long = counts.unpivot([], req, "column_name", "nulls")
        parts.append(long.where(F.col("nulls") > 0).select(
            F.lit(table).alias("table_name"), "column_name", F.col("nulls").cast("long")
        ))
    return _union(parts)


def check_widths(tables: Mapping[str, DataFrame], checks=WIDTH_CHECKS) -> DataFrame:
    """Per (table, column, width): rows longer than the width and the longest length."""
    parts = []
    for table, col, width, trimmed in checks:
        text = F.trim(F.col(col)) if trimmed else F.col(col)
        length = F.length(text)
        g = tables[table].agg(
            F.count_if(length > width).alias("rows"), F.max(length).alias("max_length")
        )
        parts.append(g.where(F.col("rows") > 0).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.lit(width).cast("int").alias("width"),
            F.col("rows").cast("long"), F.col("max_length").cast("int"),
        ))
    return _union(parts)


def site_config_json_check(web_sites: DataFrame) -> DataFrame:
    """Per site: whether the configuration is a JSON object (NULL passes) and its sorted keys."""
    keys = F.coalesce(json_object_keys_sorted("config_json"), F.array().cast("array<string>"))
    return web_sites.select("site_id", is_json_object("config_json").alias("is_object"), keys.alias("keys"))


def site_config_json_build(web_sites: DataFrame, countries: DataFrame) -> DataFrame:
    """Per site: a JSON object with the country code, currency and language (NULLs as null)."""
    joined = web_sites.join(countries.select("country_id", "iso_code"), "country_id", "left")
    doc = F.struct(
        F.col("iso_code").alias("pais"), F.col("currency_code").alias("moneda"), F.col("language_code").alias("idioma")
    )
    return joined.select("site_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("config"))


def load_row_counts(base_products: DataFrame, import_lines: DataFrame, import_charges: DataFrame) -> DataFrame:
    """Row counts after a load, overall and under one filter per table."""
    parts = [
        base_products.agg(F.count(F.lit(1)).alias("total_rows"),
                          F.count_if(F.col("product_code").startswith("PB-")).alias("filtered_rows"))
        .select(F.lit("base_products").alias("table_name"), "total_rows", "filtered_rows"),
        import_lines.agg(F.count(F.lit(1)).alias("total_rows"),
                         F.count_if(F.col("ordered_on") >= F.lit("2025-01-01").cast("date")).alias("filtered_rows"))
        .select(F.lit("import_lines").alias("table_name"), "total_rows", "filtered_rows"),
        import_charges.agg(F.count(F.lit(1)).alias("total_rows"),
                           F.count_if(F.col("charge_type").isin("flete", "seguro", "arancel")).alias("filtered_rows"))
        .select(F.lit("import_charges").alias("table_name"), "total_rows", "filtered_rows"),
    ]
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

