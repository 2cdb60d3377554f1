"""DuckDB SQL stating what the checks and table jobs return (test oracles)."""

from __future__ import annotations

from lucro.plans.quality import FOREIGN_KEYS, UNIQUE_KEYS, WIDTH_CHECKS
from lucro.sources.tables import SCHEMAS, required_columns

_FIRST_COLUMN = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}


def _unique_sql() -> str:
    parts = []
    for table, extra in UNIQUE_KEYS.items():
        for cols in [[_FIRST_COLUMN[table]], *extra]:
            value = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
            nn = " AND ".join(f"{c} IS NOT NULL" for c in cols)
            parts.append(
                f"SELECT '{table}' AS table_name, '{'|'.join(cols)}' AS key_name, {value} AS key_value, COUNT(*) AS rows "
                f"FROM {table} WHERE {nn} GROUP BY {', '.join(cols)} HAVING COUNT(*) > 1"
            )
    return "\nUNION ALL\n".join(parts)


CHECK_UNIQUE_SQL = _unique_sql()

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, '{col}' AS fk_name, CAST({col} AS VARCHAR) AS fk_value, COUNT(*) AS rows "
    f"FROM {child} c WHERE {col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col}) "
    f"GROUP BY {col}"
    for child, col, parent, pcol in FOREIGN_KEYS
)

_SAFE_JSON = "(CASE WHEN json_valid(config_json) THEN config_json ELSE 'null' END)"
_JSON_OBJECT = f"(config_json IS NULL OR json_type({_SAFE_JSON}) = 'OBJECT')"

CHECK_RULES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'fx_rates' AS table_name, rate_id AS row_id, 'fx_rates.rate > 0' AS rule FROM fx_rates WHERE NOT (rate > 0)
  UNION ALL SELECT 'import_lines', import_line_id, 'import_lines.quantity > 0' FROM import_lines WHERE NOT (quantity > 0)
  UNION ALL SELECT 'import_lines', import_line_id, 'import_lines.unit_cost_usd >= 0' FROM import_lines WHERE NOT (unit_cost_usd >= 0)
  UNION ALL SELECT 'order_lines', line_id, 'order_lines.quantity > 0' FROM order_lines WHERE NOT (quantity > 0)
  UNION ALL SELECT 'stock_movements', movement_id, 'stock_movements.quantity > 0' FROM stock_movements WHERE NOT (quantity > 0)
  UNION ALL SELECT 'import_charges', charge_id, 'import_charges.type_value >= 0' FROM import_charges WHERE NOT (type_value >= 0)
  UNION ALL SELECT 'web_sites', site_id, 'web_sites.status in (activo, cerrado, mantenimiento)' FROM web_sites
            WHERE NOT (status IN ('activo', 'cerrado', 'mantenimiento'))
  UNION ALL SELECT 'web_sites', site_id, 'web_sites.brand_status in (activa, inactiva)' FROM web_sites
            WHERE NOT (brand_status IN ('activa', 'inactiva'))
  UNION ALL SELECT 'web_sites', site_id, 'web_sites.config_json is a JSON object' FROM web_sites WHERE NOT """ + _JSON_OBJECT + """
)"""

CHECK_NOT_NULL_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls FROM {t}"
    for t in SCHEMAS
    for c in required_columns(t)
) + "\n) WHERE nulls > 0"

CHECK_WIDTHS_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({w} AS INTEGER) AS width, "
    f"COUNT(*) FILTER (WHERE length({'trim(' + c + ')' if trimmed else c}) > {w}) AS rows, "
    f"CAST(MAX(length({'trim(' + c + ')' if trimmed else c})) AS INTEGER) AS max_length FROM {t}"
    for t, c, w, trimmed in WIDTH_CHECKS
) + "\n) WHERE rows > 0"

SITE_CONFIG_JSON_CHECK_SQL = f"""
SELECT site_id, {_JSON_OBJECT} AS is_object,
       CASE WHEN config_json IS NOT NULL AND json_type({_SAFE_JSON}) = 'OBJECT'
            THEN list_sort(json_keys(CASE WHEN json_type({_SAFE_JSON}) = 'OBJECT' THEN {_SAFE_JSON} ELSE '{{}}' END))
            ELSE [] END AS keys
FROM web_sites"""

LOAD_ROW_COUNTS_SQL = """
SELECT 'base_products' AS table_name, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE starts_with(product_code, 'PB-')) AS filtered_rows FROM base_products
UNION ALL
SELECT 'import_lines', COUNT(*), COUNT(*) FILTER (WHERE ordered_on >= DATE '2025-01-01') FROM import_lines
UNION ALL
SELECT 'import_charges', COUNT(*), COUNT(*) FILTER (WHERE charge_type IN ('flete', 'seguro', 'arancel')) FROM import_charges"""

ASSIGN_SURROGATE_KEYS_SQL = """
SELECT order_code, 1000 + ROW_NUMBER() OVER (ORDER BY order_code) AS new_id FROM (SELECT DISTINCT order_code FROM sale_orders)"""

PRODUCT_ATTRIBUTES_TO_ROWS_SQL = """
SELECT * FROM (
  SELECT product_code, 'usage_type' AS attribute, usage_type AS value FROM base_products
  UNION ALL SELECT product_code, 'unit', unit FROM base_products
  UNION ALL SELECT product_code, 'category', category FROM base_products)
WHERE value IS NOT NULL"""

PRODUCT_CODE_GENERATION_SQL = """
SELECT product_name, ROW_NUMBER() OVER (ORDER BY product_id) AS n,
       'NP-' || lpad(CAST(ROW_NUMBER() OVER (ORDER BY product_id) AS VARCHAR), 7, '0') AS code
FROM base_products"""

APPEND_WITH_DEFAULTS_SQL = """
SELECT product_code, product_name, category, TRUE AS active, CAST(NULL AS TIMESTAMP) AS modified_at FROM base_products"""
