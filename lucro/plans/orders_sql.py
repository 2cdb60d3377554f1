"""DuckDB SQL stating what the order-side jobs return (test oracles)."""

from __future__ import annotations

from lucro.plans.sql_rounding import rdiv

ORDER_COST_PIVOT_SQL = """
SELECT o.order_id,
       CAST(COALESCE(SUM(CASE WHEN lower(trim(c.cost_type)) = 'envío' THEN c.amount END), 0) AS DECIMAL(26,4)) AS shipping_local,
       CAST(COALESCE(SUM(CASE WHEN lower(trim(c.cost_type)) = 'permiso sanitario' THEN c.amount END), 0) AS DECIMAL(26,4)) AS permit_local
FROM sale_orders o LEFT JOIN order_costs c ON c.order_id = o.order_id
GROUP BY o.order_id"""

ORDER_COST_ROWS_SQL = f"""
WITH p AS ({ORDER_COST_PIVOT_SQL})
SELECT order_id, 'envío' AS cost_type, shipping_local AS amount FROM p
UNION ALL
SELECT order_id, 'permiso sanitario' AS cost_type, permit_local AS amount FROM p"""

ORDER_COURIER_COST_SQL = """
SELECT o.order_id, COUNT(s.shipment_id) AS shipments,
       CAST(COALESCE(SUM(s.courier_cost_local), 0) AS DECIMAL(26,4)) AS courier_local
FROM sale_orders o LEFT JOIN shipments s ON s.order_id = o.order_id
GROUP BY o.order_id"""

HEADER_COST_PRORATE_SQL = f"""
WITH l AS (SELECT DISTINCT line_id, order_id, subtotal_local FROM order_lines),
j AS (
  SELECT l.line_id, l.order_id, o.tax_total, o.cost_total,
         CAST(l.subtotal_local * 10000 AS HUGEINT) AS sub4,
         CAST(SUM(l.subtotal_local) OVER (PARTITION BY l.order_id) * 10000 AS HUGEINT) AS s4,
         COUNT(*) OVER (PARTITION BY l.order_id) AS n,
         ROW_NUMBER() OVER (PARTITION BY l.order_id ORDER BY l.subtotal_local DESC, l.line_id) AS rk,
         CAST(o.tax_total * 10000 AS HUGEINT) AS t4, CAST(o.cost_total * 10000 AS HUGEINT) AS c4
  FROM l JOIN sale_orders o ON o.order_id = l.order_id
), s AS (
  SELECT *,
         CASE WHEN s4 <> 0 THEN {rdiv("t4 * sub4", "10000 * s4", 4)} ELSE {rdiv("t4", "10000 * n", 4)} END AS tax_sh,
         CASE WHEN s4 <> 0 THEN {rdiv("c4 * sub4", "10000 * s4", 4)} ELSE {rdiv("c4", "10000 * n", 4)} END AS cost_sh
  FROM j
)
SELECT line_id, order_id,
       CAST(tax_sh + CASE WHEN rk = 1 THEN tax_total - SUM(tax_sh) OVER (PARTITION BY order_id) ELSE 0 END AS DECIMAL(16,4)) AS tax_share,
       CAST(cost_sh + CASE WHEN rk = 1 THEN cost_total - SUM(cost_sh) OVER (PARTITION BY order_id) ELSE 0 END AS DECIMAL(16,4)) AS cost_share
FROM s"""

ORDER_TOTALS_RECOMPUTE_SQL = """
WITH l AS (SELECT DISTINCT line_id, order_id, quantity, unit_price_local FROM order_lines),
g AS (SELECT order_id, SUM(quantity * unit_price_local) AS gross FROM l GROUP BY order_id),
c AS (SELECT order_id, SUM(amount) AS costs FROM order_costs
      WHERE lower(trim(cost_type)) IN ('envío', 'permiso sanitario') GROUP BY order_id),
r AS (SELECT s.site_id, k.tax_rate FROM web_sites s JOIN countries k ON k.country_id = s.country_id),
t AS (
  SELECT o.order_id, o.gross_total AS g0, o.tax_total AS t0, o.cost_total AS c0, o.net_total AS n0,
         COALESCE(g.gross, 0) AS gross, COALESCE(g.gross, 0) * r.tax_rate AS tax, COALESCE(c.costs, 0) AS costs
  FROM sale_orders o LEFT JOIN g ON g.order_id = o.order_id LEFT JOIN c ON c.order_id = o.order_id
  LEFT JOIN r ON r.site_id = o.site_id
), x AS (
  SELECT order_id, g0, t0, c0, n0,
         CAST(ROUND(gross, 4) AS DECIMAL(16,4)) AS gross_total,
         CAST(ROUND(tax, 4) AS DECIMAL(16,4)) AS tax_total,
         CAST(ROUND(costs, 4) AS DECIMAL(16,4)) AS cost_total,
         CAST(ROUND(gross + tax + costs, 4) AS DECIMAL(16,4)) AS net_total
  FROM t
)
SELECT order_id, gross_total, tax_total, cost_total, net_total,
       (gross_total IS NOT DISTINCT FROM g0 AND tax_total IS NOT DISTINCT FROM t0
        AND cost_total IS NOT DISTINCT FROM c0 AND net_total IS NOT DISTINCT FROM n0) AS matches_stored
FROM x"""

LINE_HEADER_RECONCILE_SQL = """
WITH l AS (SELECT DISTINCT line_id, order_id, subtotal_local FROM order_lines),
s AS (SELECT order_id, SUM(subtotal_local) AS total FROM l GROUP BY order_id)
SELECT o.order_id, o.gross_total, CAST(COALESCE(s.total, 0) AS DECIMAL(26,4)) AS lines_total,
       CAST(o.gross_total - COALESCE(s.total, 0) AS DECIMAL(27,4)) AS difference
FROM sale_orders o LEFT JOIN s ON s.order_id = o.order_id
WHERE o.gross_total <> COALESCE(s.total, 0)"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT order_id, order_code, status_code FROM sale_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.order_id)"""

CUSTOMER_LATEST_ORDER_SQL = """
SELECT customer_id, order_id, ordered_at, site_id, COUNT(*) OVER (PARTITION BY customer_id) AS orders
FROM sale_orders
QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY ordered_at DESC, order_id DESC) = 1"""

ORDER_CODE_PERIOD_CHECK_SQL = """
SELECT order_id, order_code, period_in_code, expected FROM (
  SELECT order_id, order_code, string_split(order_code, '-')[2] AS period_in_code,
         strftime(ordered_at, '%Y%m') AS expected
  FROM sale_orders)
WHERE period_in_code IS DISTINCT FROM expected"""

LATE_LOADED_ORDERS_SQL = """
WITH o AS (
  SELECT site_id, CAST(date_trunc('month', ordered_at) AS DATE) AS month,
         epoch_us(created_at) - epoch_us(ordered_at) AS lag
  FROM sale_orders)
SELECT site_id, month, COUNT(*) AS orders, COUNT(*) FILTER (WHERE lag > 24 * 3600000000) AS late_orders,
       CAST(floor(MAX(lag) / 3600000000.0) AS BIGINT) AS max_lag_hours
FROM o GROUP BY site_id, month"""

MART_KEY_DUPLICATES_SQL = """
WITH l AS (SELECT DISTINCT line_id, order_id, listing_id FROM order_lines)
SELECT o.order_code, li.product_code, COUNT(*) AS lines
FROM l JOIN sale_orders o ON o.order_id = l.order_id JOIN listings li ON li.listing_id = l.listing_id
GROUP BY o.order_code, li.product_code HAVING COUNT(*) > 1"""

SITE_RESOLUTION_SQL = """
SELECT s.site_id, s.site_code, s.brand_name, c.iso_code, c.country_name, c.currency_code,
       s.currency_code AS site_currency, c.currency_code = s.currency_code AS currency_matches
FROM web_sites s JOIN countries c ON c.country_id = s.country_id"""

LISTING_DEDUPE_SQL = """
WITH g AS (SELECT retail_product_id, site_id, MIN(listing_id) AS kept_listing_id, COUNT(*) - 1 AS duplicates,
                  MAX(listing_id) AS last_id
           FROM listings GROUP BY retail_product_id, site_id)
SELECT g.retail_product_id, g.site_id, g.kept_listing_id, g.duplicates, l.commercial_name, l.product_code, l.active
FROM g JOIN listings l ON l.listing_id = g.last_id"""

SHIPPING_COST_RECOVERY_SQL = f"""
WITH c AS (SELECT order_id, SUM(amount) AS charged FROM order_costs
           WHERE lower(trim(cost_type)) = 'envío' GROUP BY order_id),
p AS (SELECT order_id, SUM(courier_cost_local) AS paid FROM shipments GROUP BY order_id),
o AS (SELECT o.order_id, k.iso_code AS country_code, k.country_name,
             CAST(date_trunc('month', CAST(o.ordered_at AS DATE)) AS DATE) AS month
      FROM sale_orders o JOIN web_sites s ON s.site_id = o.site_id JOIN countries k ON k.country_id = s.country_id),
g AS (SELECT o.country_code, o.country_name, o.month, COUNT(*) AS orders,
             COUNT(p.order_id) AS shipped_orders,
             SUM(COALESCE(c.charged, 0)) AS charged, SUM(COALESCE(p.paid, 0)) AS paid
      FROM o LEFT JOIN c ON c.order_id = o.order_id LEFT JOIN p ON p.order_id = o.order_id
      GROUP BY o.country_code, o.country_name, o.month)
SELECT country_code, country_name, month, orders, shipped_orders,
       CAST(charged AS DECIMAL(26,4)) AS shipping_charged_local,
       CAST(paid AS DECIMAL(26,4)) AS courier_paid_local,
       CAST({rdiv("CAST(charged * 10000 AS HUGEINT) * 100", "CAST(paid * 10000 AS HUGEINT)", 2)} AS DECIMAL(26,2))
         AS recovery_pct
FROM g"""

COURIER_COST_COMPARISON_SQL = f"""
WITH o AS (SELECT order_id, MIN(site_id) AS site_id FROM sale_orders GROUP BY order_id),
s AS (SELECT sh.order_id, sh.courier_name, sh.currency_code, sh.courier_cost_local,
             CAST(date_trunc('month', CAST(timezone('UTC', sh.created_at) AS DATE)) AS DATE) AS month
      FROM shipments sh),
j AS (SELECT k.iso_code AS country_code, s.currency_code, s.courier_name, s.month, s.courier_cost_local
      FROM s JOIN o ON o.order_id = s.order_id JOIN web_sites w ON w.site_id = o.site_id
      JOIN countries k ON k.country_id = w.country_id),
g AS (SELECT country_code, currency_code, courier_name, month, COUNT(*) AS shipments,
             SUM(courier_cost_local) AS cost
      FROM j GROUP BY 1, 2, 3, 4)
SELECT country_code, currency_code, courier_name, month, shipments, CAST(cost AS DECIMAL(26,4)) AS cost_local,
       CAST({rdiv("CAST(cost * 10000 AS HUGEINT)", "shipments * 10000", 4)} AS DECIMAL(20,4)) AS avg_cost_local,
       CAST({rdiv("shipments * 100", "SUM(shipments) OVER (PARTITION BY country_code, month)", 2)} AS DECIMAL(8,2))
         AS share_pct
FROM g"""
