"""DuckDB SQL stating what the sales fact and its reports return.

These are test oracles, written independently of the Spark plans: money is
carried as exact integers (hundredths, ten-thousandths, millionths) in
HUGEINT and every value is rounded once, half away from zero, by integer
division.  Tables are referenced by their extract names.
"""

from __future__ import annotations

from lucro.plans.orders_sql import HEADER_COST_PRORATE_SQL
from lucro.plans.sql_rounding import rdiv


_MART_BASE = """
lines AS (
  SELECT DISTINCT line_id, order_id, listing_id, quantity, unit_price_local, subtotal_local FROM order_lines
), courier AS (
  SELECT order_id, SUM(courier_cost_local) AS courier FROM shipments GROUP BY order_id
), extract AS (
  SELECT l.line_id, CAST(o.ordered_at AS DATE) AS order_date, c.iso_code AS country_code, c.country_name,
         s.site_id, s.site_code, s.brand_name AS brand, o.order_code, o.tax_total, o.cost_total,
         l.quantity, l.unit_price_local, l.subtotal_local, li.commercial_name,
         CAST(COALESCE(sh.courier, 0) AS DECIMAL(16,4)) AS courier_local,
         l.order_id, l.listing_id, s.currency_code, li.product_code
  FROM lines l
  JOIN sale_orders o ON o.order_id = l.order_id
  JOIN web_sites s ON s.site_id = o.site_id
  JOIN countries c ON c.country_id = s.country_id
  JOIN listings li ON li.listing_id = l.listing_id
  LEFT JOIN courier sh ON sh.order_id = l.order_id
), kept AS (
  SELECT MIN(rate_id) AS rate_id FROM fx_rates GROUP BY quote_currency, valid_from
), periods AS (
  SELECT f.rate_id, f.quote_currency, f.rate, f.valid_from,
         LEAST(f.valid_to, LEAD(f.valid_from) OVER (PARTITION BY f.quote_currency ORDER BY f.valid_from)) AS eff_to
  FROM fx_rates f JOIN kept k ON k.rate_id = f.rate_id
), products AS (
  SELECT product_code, product_name, lower(trim(category)) AS category
  FROM base_products QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY product_id) = 1
), imports AS (
  SELECT product_code, SUM(quantity) AS units, SUM(subtotal_usd) AS goods FROM import_lines GROUP BY product_code
), priced AS (
  SELECT e.*, trim(e.commercial_name) AS listing_name,
         CASE WHEN p.product_code IS NULL THEN 'producto no mapeado' ELSE p.product_name END AS product_name,
         CASE WHEN p.product_code IS NULL THEN 'sin categoria' ELSE p.category END AS category,
         pr.rate,
         CAST(e.subtotal_local * 10000 AS HUGEINT) AS s4,
         CAST(e.cost_total * 10000 AS HUGEINT) AS c4,
         CAST(e.quantity * 100 AS HUGEINT) AS q2,
         CAST(pr.rate * 1000000 AS HUGEINT) AS r6,
         CASE WHEN p.product_code IS NOT NULL AND i.units <> 0 THEN CAST(i.goods * 10000 AS HUGEINT) ELSE 0 END AS g4,
         CASE WHEN p.product_code IS NOT NULL AND i.units <> 0 THEN CAST(i.units * 100 AS HUGEINT) ELSE 1 END AS u2
  FROM extract e
  JOIN periods pr ON pr.quote_currency = e.currency_code AND e.order_date >= pr.valid_from
       AND (pr.eff_to IS NULL OR e.order_date < pr.eff_to)
  LEFT JOIN products p ON p.product_code = e.product_code
  LEFT JOIN imports i ON i.product_code = p.product_code
)"""

_NM = "(s4 * 1000000 * u2 - g4 * q2 * r6 - c4 * 1000000 * u2)"

_MART_SELECT = f"""
SELECT line_id, order_date, country_code, country_name, site_id, site_code, brand, order_code,
       product_code, listing_name, product_name, category, quantity, unit_price_local, subtotal_local,
       tax_total AS tax_local, courier_local, CAST(rate AS DECIMAL(16,6)) AS fx_rate,
       CAST(CASE WHEN r6 > 0 THEN {rdiv("s4 * 100", "r6", 4)} ELSE 0 END AS DECIMAL(16,4)) AS revenue_usd,
       CAST({rdiv("g4", "100 * u2", 4)} AS DECIMAL(16,4)) AS unit_cost_usd,
       CAST(CASE WHEN r6 > 0 THEN {rdiv("c4 * 100", "r6", 4)} ELSE 0 END AS DECIMAL(16,4)) AS logistics_usd,
       CAST(CASE WHEN r6 > 0 THEN {rdiv("g4 * q2 * r6 + c4 * 1000000 * u2", "10000 * u2 * r6", 4)}
                 ELSE {rdiv("g4 * q2", "10000 * u2", 4)} END AS DECIMAL(16,4)) AS total_cost_usd,
       CAST(CASE WHEN r6 > 0 THEN {rdiv(_NM, "10000 * u2 * r6", 4)}
                 ELSE {rdiv("-(g4 * q2)", "10000 * u2", 4)} END AS DECIMAL(16,4)) AS margin_usd,
       CAST(CASE WHEN r6 > 0 AND s4 <> 0 THEN {rdiv(_NM, "10000 * u2 * s4", 2)} ELSE 0 END AS DECIMAL(8,2)) AS margin_pct,
       order_id, listing_id, currency_code
FROM priced"""

# The unified sales fact with the helper columns order_id, listing_id, currency_code.
UNIFIED_SALES_SQL = "WITH " + _MART_BASE.strip() + "\n" + _MART_SELECT


def _prorated_fact_sql(shares_sql: str) -> str:
    """The fact with header tax and costs split over lines (``shares_sql`` gives the shares)."""
    base = _MART_BASE.strip().replace(
        "  LEFT JOIN courier sh ON sh.order_id = l.order_id\n)",
        "  LEFT JOIN courier sh ON sh.order_id = l.order_id\n  JOIN shares x ON x.line_id = l.line_id\n)",
    ).replace(
        "l.order_id, l.listing_id, s.currency_code, li.product_code",
        "l.order_id, l.listing_id, s.currency_code, li.product_code, x.tax_share, x.cost_share",
    ).replace("CAST(e.cost_total * 10000 AS HUGEINT) AS c4", "CAST(e.cost_share * 10000 AS HUGEINT) AS c4")
    select = _MART_SELECT.replace("tax_total AS tax_local", "tax_share AS tax_local")
    return f"WITH shares AS ({shares_sql}),\n" + base + "\n" + select

MART_COLUMNS_SQL = (
    "line_id, order_date, country_code, country_name, site_id, site_code, brand, order_code, product_code, "
    "listing_name, product_name, category, quantity, unit_price_local, subtotal_local, tax_local, courier_local, "
    "fx_rate, revenue_usd, unit_cost_usd, logistics_usd, total_cost_usd, margin_usd, margin_pct"
)

UNIFY_SALES_MART_SQL = f"SELECT {MART_COLUMNS_SQL} FROM ({UNIFIED_SALES_SQL})"

# Retail extract: distinct lines with order, site, country, listing and courier cost.
SALES_EXTRACT_SQL = (
    "WITH " + _MART_BASE.strip().split("), kept AS (")[0] + ")\n"
    "SELECT line_id, order_date, country_code, country_name, site_id, site_code, brand, order_code, tax_total, "
    "cost_total, quantity, unit_price_local, subtotal_local, commercial_name, courier_local FROM extract"
)

CAPPED_EXTRACT_SQL = (
    f"SELECT * FROM ({SALES_EXTRACT_SQL}) ORDER BY order_code, line_id LIMIT 500"
)

# The fact built without lookups: rate 1, no product cost, code = commercial name.
UNIFY_SALES_MART_STUB_SQL = f"""
WITH lines AS (
  SELECT DISTINCT line_id, order_id, listing_id, quantity, unit_price_local, subtotal_local FROM order_lines
), courier AS (
  SELECT order_id, SUM(courier_cost_local) AS courier FROM shipments GROUP BY order_id
), b AS (
  SELECT l.line_id, CAST(o.ordered_at AS DATE) AS order_date, c.iso_code AS country_code, s.site_id,
         s.brand_name AS brand, o.order_code, li.commercial_name AS product_code, l.quantity, l.subtotal_local,
         o.tax_total AS tax_local, CAST(COALESCE(sh.courier, 0) AS DECIMAL(16,4)) AS courier_local,
         o.cost_total, CAST(l.subtotal_local * 10000 AS HUGEINT) AS s4, CAST(o.cost_total * 10000 AS HUGEINT) AS c4
  FROM lines l
  JOIN sale_orders o ON o.order_id = l.order_id
  JOIN web_sites s ON s.site_id = o.site_id
  LEFT JOIN countries c ON c.country_id = s.country_id
  JOIN listings li ON li.listing_id = l.listing_id
  LEFT JOIN courier sh ON sh.order_id = l.order_id
)
SELECT line_id, order_date, country_code, site_id, brand, order_code, product_code, quantity, subtotal_local,
       tax_local, courier_local, CAST(1 AS DECIMAL(16,6)) AS fx_rate,
       CAST(subtotal_local AS DECIMAL(16,4)) AS revenue_usd,
       CAST(cost_total AS DECIMAL(16,4)) AS logistics_usd,
       CAST(cost_total AS DECIMAL(16,4)) AS total_cost_usd,
       CAST(subtotal_local - cost_total AS DECIMAL(16,4)) AS margin_usd,
       CAST(CASE WHEN s4 <> 0 THEN {rdiv("(s4 - c4) * 100", "s4", 2)} ELSE 0 END AS DECIMAL(8,2)) AS margin_pct
FROM b"""


def over_mart(select_sql: str) -> str:
    """Wrap a report written against a relation named ``mart``."""
    return f"WITH mart AS ({UNIFIED_SALES_SQL})\n{select_sql}"


def _ratio(num: str, den: str) -> str:
    return f"CAST({rdiv(f'CAST(SUM({num}) * 10000 AS HUGEINT) * 100', f'CAST(SUM({den}) * 10000 AS HUGEINT)', 2)} AS DECIMAL(26,2))"


def _r2(col: str) -> str:
    return f"CAST(ROUND(SUM({col}), 2) AS DECIMAL(26,2))"


def _mean(col: str, scale: int, width: int) -> str:
    return f"CAST({rdiv(f'CAST(SUM({col}) * {10 ** scale} AS HUGEINT)', f'COUNT({col}) * {10 ** scale}', scale)} AS DECIMAL({width},{scale}))"


CATEGORY_PROFITABILITY_SQL = over_mart(f"""
SELECT category, COUNT(DISTINCT order_code) AS orders, CAST(SUM(quantity) AS DECIMAL(24,2)) AS units,
       {_r2("revenue_usd")} AS revenue_usd, {_r2("total_cost_usd")} AS total_cost_usd,
       {_r2("margin_usd")} AS margin_usd, {_ratio("margin_usd", "revenue_usd")} AS margin_pct
FROM mart GROUP BY category ORDER BY margin_usd DESC NULLS FIRST, category""")

BRAND_EFFECTIVENESS_SQL = over_mart(f"""
SELECT brand, COUNT(DISTINCT site_id) AS sites, COUNT(DISTINCT order_code) AS orders,
       {_r2("revenue_usd")} AS revenue_usd, {_r2("margin_usd")} AS margin_usd,
       {_mean("margin_pct", 2, 10)} AS avg_margin_pct
FROM mart GROUP BY brand ORDER BY margin_usd DESC NULLS FIRST, brand""")

COUNTRY_MARGIN_SQL = over_mart(f"""
SELECT country_code, country_name, COUNT(DISTINCT order_code) AS orders,
       {_r2("revenue_usd")} AS revenue_usd, {_r2("total_cost_usd")} AS total_cost_usd,
       {_r2("margin_usd")} AS margin_usd, {_ratio("margin_usd", "revenue_usd")} AS margin_pct
FROM mart GROUP BY country_code, country_name ORDER BY margin_usd DESC NULLS FIRST, country_code""")

PRODUCT_BUY_VS_SELL_SQL = over_mart(f"""
SELECT product_code, product_name, category, CAST(SUM(quantity) AS DECIMAL(24,2)) AS quantity,
       {_mean("unit_cost_usd", 4, 20)} AS avg_unit_cost_usd,
       CAST(ROUND(AVG(CASE WHEN quantity <> 0 THEN CAST(revenue_usd AS DECIMAL(38,10)) / quantity END), 4) AS DECIMAL(20,4)) AS avg_unit_price_usd,
       {_r2("revenue_usd")} AS revenue_usd, {_r2("total_cost_usd")} AS total_cost_usd, {_r2("margin_usd")} AS margin_usd
FROM mart GROUP BY product_code, product_name, category
ORDER BY margin_usd DESC NULLS FIRST, product_code, product_name, category""")

LOGISTICS_EFFICIENCY_SQL = over_mart(f"""
SELECT country_code, country_name, {_r2("logistics_usd")} AS logistics_usd, {_r2("revenue_usd")} AS revenue_usd,
       {_ratio("logistics_usd", "revenue_usd")} AS logistics_pct
FROM mart GROUP BY country_code, country_name ORDER BY logistics_pct DESC NULLS FIRST, country_code""")

CATEGORY_DRILLDOWN_SQL = over_mart(f"""
SELECT category, {_r2("revenue_usd")} AS revenue_usd, {_r2("total_cost_usd")} AS total_cost_usd,
       {_r2("margin_usd")} AS margin_usd, {_ratio("margin_usd", "revenue_usd")} AS margin_pct
FROM mart WHERE category = 'aceites esenciales' GROUP BY category""")

BRAND_VS_COST_SQL = over_mart(f"""
SELECT brand, {_r2("revenue_usd")} AS revenue_usd, {_r2("total_cost_usd")} AS total_cost_usd,
       {_r2("margin_usd")} AS margin_usd, {_mean("margin_pct", 2, 10)} AS avg_margin_pct
FROM mart GROUP BY brand ORDER BY margin_usd DESC NULLS FIRST, brand""")

COUNTRY_COST_BREAKDOWN_SQL = over_mart(f"""
SELECT country_code, country_name, {_r2("revenue_usd")} AS revenue_usd, {_r2("logistics_usd")} AS logistics_usd,
       {_r2("total_cost_usd")} AS total_cost_usd, {_r2("margin_usd")} AS margin_usd
FROM mart GROUP BY country_code, country_name ORDER BY margin_usd DESC NULLS FIRST, country_code""")

TOP_SITES_BY_MARGIN_SQL = over_mart(f"""
SELECT country_code, country_name, site_code, brand, {_r2("revenue_usd")} AS revenue_usd,
       {_r2("total_cost_usd")} AS total_cost_usd, {_r2("margin_usd")} AS margin_usd,
       {_mean("margin_pct", 2, 10)} AS avg_margin_pct
FROM mart GROUP BY country_code, country_name, site_code, brand
ORDER BY margin_usd DESC NULLS FIRST, country_code, site_code LIMIT 20""")

LATEST_SALES_SQL = over_mart("""
SELECT line_id, order_date, country_name, site_code, brand, category, product_code, product_name,
       revenue_usd, total_cost_usd, margin_usd, margin_pct
FROM mart ORDER BY order_date DESC, order_code, line_id LIMIT 100""")

MONTHLY_MARGIN_BY_COUNTRY_SQL = over_mart(f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, country_code, COUNT(DISTINCT order_code) AS orders,
       {_r2("revenue_usd")} AS revenue_usd, {_r2("total_cost_usd")} AS total_cost_usd,
       {_r2("margin_usd")} AS margin_usd, {_ratio("margin_usd", "revenue_usd")} AS margin_pct
FROM mart GROUP BY 1, 2 ORDER BY 1, 2""")

CURRENCY_EXPOSURE_SQL = over_mart(f"""
SELECT currency_code AS currency, CAST(SUM(subtotal_local) AS DECIMAL(26,4)) AS local_revenue,
       {_r2("revenue_usd")} AS revenue_usd,
       CAST({rdiv("CAST(SUM(subtotal_local) * 10000 AS HUGEINT)", "CAST(SUM(revenue_usd) * 10000 AS HUGEINT)", 6)} AS DECIMAL(20,6)) AS avg_rate
FROM mart GROUP BY currency_code ORDER BY currency_code""")

MARGIN_BY_ORDER_STATUS_SQL = over_mart(f"""
SELECT o.status_code, COUNT(*) AS lines, {_r2("m.revenue_usd")} AS revenue_usd, {_r2("m.margin_usd")} AS margin_usd
FROM mart m JOIN (SELECT DISTINCT order_code, status_code FROM sale_orders) o ON o.order_code = m.order_code
GROUP BY o.status_code ORDER BY o.status_code""")

TOP_LISTINGS_BY_REVENUE_SQL = over_mart("""
SELECT listing_id, COUNT(*) AS lines, CAST(SUM(quantity) AS DECIMAL(24,2)) AS units,
       CAST(ROUND(SUM(revenue_usd), 2) AS DECIMAL(26,2)) AS revenue_usd
FROM mart GROUP BY listing_id ORDER BY SUM(revenue_usd) DESC, listing_id LIMIT 50""")


def prorated_fact_sql() -> str:
    return _prorated_fact_sql(HEADER_COST_PRORATE_SQL)


UNIFY_SALES_MART_PRORATED_SQL = f"SELECT {MART_COLUMNS_SQL} FROM ({prorated_fact_sql()})"

COUNTRY_MARGIN_PRORATED_SQL = f"""
WITH mart AS ({prorated_fact_sql()})
SELECT country_code, country_name, COUNT(DISTINCT order_code) AS orders,
       {_r2("revenue_usd")} AS revenue_usd, {_r2("total_cost_usd")} AS total_cost_usd,
       {_r2("margin_usd")} AS margin_usd, {_ratio("margin_usd", "revenue_usd")} AS margin_pct
FROM mart GROUP BY country_code, country_name ORDER BY margin_usd DESC NULLS FIRST, country_code"""

CUSTOMER_COHORT_MARGIN_SQL = over_mart(f"""
, oc AS (SELECT order_id, MIN(customer_id) AS customer_id FROM sale_orders GROUP BY order_id),
c AS (SELECT customer_id, CAST(date_trunc('month', MIN(CAST(ordered_at AS DATE))) AS DATE) AS cohort_month
      FROM sale_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.cohort_month, CAST(date_trunc('month', m.order_date) AS DATE) AS order_month,
       COUNT(DISTINCT oc.customer_id) AS customers, COUNT(DISTINCT m.order_id) AS orders,
       {_r2("m.revenue_usd")} AS revenue_usd, {_r2("m.margin_usd")} AS margin_usd,
       {_ratio("m.margin_usd", "m.revenue_usd")} AS margin_pct
FROM mart m LEFT JOIN oc ON oc.order_id = m.order_id LEFT JOIN c ON c.customer_id = oc.customer_id
GROUP BY 1, 2
ORDER BY 1 NULLS FIRST, 2""")

RETURNS_MARGIN_IMPACT_SQL = over_mart(f"""
, st AS (SELECT order_id, MIN(lower(trim(status_code))) AS status FROM sale_orders GROUP BY order_id),
l AS (SELECT m.brand, CAST(date_trunc('month', m.order_date) AS DATE) AS month, m.revenue_usd, m.margin_usd,
             CASE WHEN st.status = 'cancelada' THEN m.revenue_usd ELSE 0 END AS c_rev,
             CASE WHEN st.status = 'devuelta' THEN m.revenue_usd ELSE 0 END AS r_rev,
             CASE WHEN st.status = 'cancelada' THEN m.margin_usd ELSE 0 END AS c_mar,
             CASE WHEN st.status = 'devuelta' THEN m.margin_usd ELSE 0 END AS r_mar
      FROM mart m LEFT JOIN st ON st.order_id = m.order_id)
SELECT brand, month, COUNT(*) AS lines, {_r2("revenue_usd")} AS revenue_usd, {_r2("margin_usd")} AS margin_usd,
       {_r2("c_rev")} AS cancelled_revenue_usd, {_r2("r_rev")} AS returned_revenue_usd,
       {_r2("c_mar")} AS cancelled_margin_usd, {_r2("r_mar")} AS returned_margin_usd,
       CAST({rdiv("CAST(SUM(c_rev + r_rev) * 10000 AS HUGEINT) * 100", "CAST(SUM(revenue_usd) * 10000 AS HUGEINT)", 2)}
            AS DECIMAL(26,2)) AS lost_revenue_pct
FROM l GROUP BY brand, month ORDER BY brand, month""")
