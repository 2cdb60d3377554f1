"""SQL stating what the costing, restatement and address jobs return; the tests compare both."""

from __future__ import annotations

from lucro.plans.sales_sql import UNIFY_SALES_MART_SQL

CHECK_ORDER_ADDRESSES_SQL = """
SELECT o.order_id, o.customer_id, o.address_id,
       CASE WHEN a.address_id IS NULL THEN 'unknown_address' ELSE 'other_customer' END AS reason, a.customer_id AS owner_id
FROM sale_orders o LEFT JOIN customer_addresses a ON a.address_id = o.address_id
WHERE NOT EXISTS (SELECT 1 FROM customer_addresses x WHERE x.address_id = o.address_id AND x.customer_id = o.customer_id)"""

FIFO_COST_OF_SALES_SQL = """
WITH l AS (SELECT DISTINCT line_id, order_id, listing_id, quantity FROM order_lines WHERE quantity > 0),
s AS (
  SELECT l.line_id, li.product_code, l.quantity,
         SUM(l.quantity) OVER (PARTITION BY li.product_code ORDER BY o.ordered_at, l.line_id) AS hi
  FROM l JOIN sale_orders o ON o.order_id = l.order_id JOIN listings li ON li.listing_id = l.listing_id
  WHERE li.product_code IS NOT NULL
), b AS (
  SELECT product_code, quantity, unit_cost_usd,
         SUM(quantity) OVER (PARTITION BY product_code ORDER BY arrived_on, import_line_id) AS hi
  FROM import_lines WHERE arrived_on IS NOT NULL AND quantity > 0
), t AS (
  SELECT s.line_id, LEAST(s.hi, b.hi) - GREATEST(s.hi - s.quantity, b.hi - b.quantity) AS units, b.unit_cost_usd
  FROM s JOIN b ON b.product_code = s.product_code AND b.hi > s.hi - s.quantity AND b.hi - b.quantity < s.hi
), c AS (
  SELECT line_id, SUM(units) AS units, SUM(CAST(units AS DECIMAL(16,2)) * unit_cost_usd) AS cost FROM t GROUP BY line_id
)
SELECT s.line_id, s.product_code, s.quantity, CAST(COALESCE(c.units, 0) AS DECIMAL(14,2)) AS units_covered,
       CAST(ROUND(COALESCE(c.cost, 0), 4) AS DECIMAL(20,4)) AS cost_usd
FROM s LEFT JOIN c ON c.line_id = s.line_id"""

FX_RESTATEMENT_SQL = f"""
WITH old AS ({UNIFY_SALES_MART_SQL}),
new AS ({UNIFY_SALES_MART_SQL.replace("MIN(rate_id)", "MAX(rate_id)")})
SELECT COALESCE(o.line_id, n.line_id) AS line_id, COALESCE(o.order_date, n.order_date) AS order_date,
       CASE WHEN o.line_id IS NULL THEN 'added' WHEN n.line_id IS NULL THEN 'removed' ELSE 'restated' END AS change,
       o.fx_rate AS old_fx_rate, n.fx_rate AS new_fx_rate, o.revenue_usd AS old_revenue_usd,
       n.revenue_usd AS new_revenue_usd, o.margin_usd AS old_margin_usd, n.margin_usd AS new_margin_usd
FROM old o FULL JOIN new n ON n.line_id = o.line_id
WHERE o.fx_rate IS DISTINCT FROM n.fx_rate"""
