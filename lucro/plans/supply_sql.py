"""DuckDB SQL stating what the rate, product, import and stock jobs return (test oracles)."""

from __future__ import annotations

from lucro.plans.sales_sql import over_mart
from lucro.plans.sql_rounding import rdiv

FX_PERIOD_CLEANUP_SQL = """
WITH kept AS (SELECT MIN(rate_id) AS rate_id FROM fx_rates GROUP BY quote_currency, valid_from)
SELECT f.rate_id, f.quote_currency, f.rate, f.valid_from,
       LEAST(f.valid_to, LEAD(f.valid_from) OVER (PARTITION BY f.quote_currency ORDER BY f.valid_from)) AS effective_to
FROM fx_rates f JOIN kept k ON k.rate_id = f.rate_id"""

FX_RATE_MOVES_SQL = f"""
WITH p AS ({FX_PERIOD_CLEANUP_SQL}),
m AS (SELECT p.*, LAG(rate_id) OVER w AS prev_rate_id, LAG(rate) OVER w AS prev_rate,
             LAG(effective_to) OVER w AS prev_to
      FROM p WINDOW w AS (PARTITION BY quote_currency ORDER BY valid_from)),
c AS (SELECT m.*, CAST(rate - prev_rate AS DECIMAL(15,6)) AS change,
             CAST({rdiv("CAST((rate - prev_rate) * 1000000 AS HUGEINT) * 100", "CAST(prev_rate * 1000000 AS HUGEINT)", 4)}
                  AS DECIMAL(12,4)) AS change_pct
      FROM m)
SELECT quote_currency, rate_id, valid_from, effective_to, rate, prev_rate_id, prev_rate, change, change_pct,
       CAST(valid_from - prev_to AS INTEGER) AS gap_days, abs(change_pct) >= 5 AS is_jump
FROM c"""

CURRENT_FX_RATES_SQL = """
SELECT quote_currency, rate_id, rate, valid_from FROM fx_rates WHERE valid_to IS NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY quote_currency ORDER BY valid_from DESC, rate_id) = 1"""

ORDER_FX_ASOF_SQL = f"""
WITH p AS ({FX_PERIOD_CLEANUP_SQL}),
o AS (SELECT o.order_id, CAST(o.ordered_at AS DATE) AS order_date, s.currency_code AS currency
      FROM sale_orders o LEFT JOIN web_sites s ON s.site_id = o.site_id)
SELECT o.order_id, o.order_date, o.currency, p.rate_id, p.rate
FROM o LEFT JOIN p ON p.quote_currency = o.currency AND o.order_date >= p.valid_from
     AND (p.effective_to IS NULL OR o.order_date < p.effective_to)"""

FX_COVERAGE_GAPS_SQL = f"""
SELECT currency, order_date, COUNT(*) AS orders FROM ({ORDER_FX_ASOF_SQL}) WHERE rate IS NULL
GROUP BY currency, order_date"""

IMPORT_CURRENT_FX_SQL = f"""
WITH i AS (SELECT import_id, MIN(local_currency) AS local_currency, MIN(fx_rate) AS lo, MAX(fx_rate) AS hi
           FROM import_lines GROUP BY import_id),
c AS ({CURRENT_FX_RATES_SQL})
SELECT i.import_id, i.local_currency, c.rate_id, c.rate,
       CASE WHEN c.rate IS NULL THEN NULL ELSE (i.lo <> c.rate OR i.hi <> c.rate) END AS stored_rate_differs
FROM i LEFT JOIN c ON c.quote_currency = i.local_currency"""

PRODUCT_UNIT_COST_SQL = f"""
WITH p AS (SELECT DISTINCT product_code FROM base_products),
t AS (SELECT product_code, COUNT(*) AS lots, SUM(quantity) AS units,
             CAST(SUM(subtotal_usd) * 10000 AS HUGEINT) AS g4, CAST(SUM(quantity) * 100 AS HUGEINT) AS u2
      FROM import_lines GROUP BY product_code)
SELECT p.product_code, COALESCE(t.lots, 0) AS lots, CAST(COALESCE(t.units, 0) AS DECIMAL(24,2)) AS units,
       CAST(COALESCE({rdiv("t.g4", "100 * t.u2", 4)}, 0) AS DECIMAL(16,4)) AS unit_cost_usd
FROM p LEFT JOIN t ON t.product_code = p.product_code"""

LISTING_PRODUCT_CONTEXT_SQL = f"""
WITH p AS (SELECT product_code, product_name, lower(trim(category)) AS category FROM base_products
           QUALIFY ROW_NUMBER() OVER (PARTITION BY product_code ORDER BY product_id) = 1),
t AS (SELECT product_code, CAST(SUM(subtotal_usd) * 10000 AS HUGEINT) AS g4, CAST(SUM(quantity) * 100 AS HUGEINT) AS u2
      FROM import_lines GROUP BY product_code)
SELECT l.listing_id, l.product_code,
       CASE WHEN p.product_code IS NULL THEN 'producto no mapeado' ELSE p.product_name END AS product_name,
       CASE WHEN p.product_code IS NULL THEN 'sin categoria' ELSE p.category END AS category,
       CAST(CASE WHEN p.product_code IS NULL THEN 0 ELSE COALESCE({rdiv("t.g4", "100 * t.u2", 4)}, 0) END AS DECIMAL(16,4)) AS unit_cost_usd,
       p.product_code IS NOT NULL AS mapped
FROM listings l LEFT JOIN p ON p.product_code = l.product_code LEFT JOIN t ON t.product_code = p.product_code"""

CATEGORY_USAGE_RECODE_SQL = """
SELECT product_code, lower(trim(category)) AS category, usage, usage_type IS NOT DISTINCT FROM usage AS agrees FROM (
  SELECT product_code, category, usage_type,
         CASE lower(trim(category))
           WHEN 'suplementos' THEN 'consumo' WHEN 'infusiones' THEN 'consumo' WHEN 'snacks funcionales' THEN 'consumo'
           WHEN 'aceites esenciales' THEN 'tópico' WHEN 'cuidado de la piel' THEN 'tópico'
           WHEN 'cuidado capilar' THEN 'tópico' WHEN 'bienestar íntimo' THEN 'tópico'
           WHEN 'aromaterapia' THEN 'ambiental' ELSE 'mixto' END AS usage
  FROM base_products)"""

IMPORT_LINE_VALUATION_SQL = f"""
WITH v AS (
  SELECT import_line_id, lot_code, subtotal_usd AS s0, unit_cost_local AS u0, subtotal_local AS l0,
         CAST(ROUND(quantity * unit_cost_usd, 4) AS DECIMAL(16,4)) AS subtotal_usd,
         CAST(ROUND(unit_cost_usd * fx_rate, 4) AS DECIMAL(14,4)) AS unit_cost_local,
         CAST({rdiv("CAST(quantity * 100 AS HUGEINT) * CAST(unit_cost_usd * 10000 AS HUGEINT) * CAST(fx_rate * 1000000 AS HUGEINT)", "1000000000000", 4)} AS DECIMAL(16,4)) AS subtotal_local
  FROM import_lines)
SELECT import_line_id, lot_code, subtotal_usd, unit_cost_local, subtotal_local,
       (subtotal_usd = s0 AND unit_cost_local = u0 AND subtotal_local = l0) AS matches_stored
FROM v"""

IMPORT_CHARGE_AMOUNTS_SQL = """
SELECT charge_id, import_id, lower(trim(charge_type)) AS charge_type,
       CAST(ROUND(CASE WHEN is_percentage THEN type_value * 100 ELSE type_value END * fx_rate, 4) AS DECIMAL(14,4)) AS local_amount,
       CAST(CASE WHEN fx_rate = 0 THEN NULL ELSE ROUND(CASE WHEN is_percentage THEN type_value * 100 ELSE type_value END, 4) END AS DECIMAL(14,4)) AS usd_amount
FROM import_charges"""

SUPPLIER_SPEND_SQL = f"""
WITH imp AS (SELECT import_id, MIN(supplier_code) AS supplier_code FROM import_lines GROUP BY import_id),
ch AS (SELECT i.supplier_code,
              SUM({rdiv("CAST(c.local_amount * 10000 AS HUGEINT) * 100", "CAST(c.fx_rate * 1000000 AS HUGEINT)", 4)}) AS charges
       FROM import_charges c JOIN imp i ON i.import_id = c.import_id GROUP BY i.supplier_code),
g AS (SELECT supplier_code, COUNT(DISTINCT import_id) AS imports, SUM(subtotal_usd) AS goods FROM import_lines GROUP BY supplier_code),
ctry AS (SELECT supplier_code, supplier_country FROM (
           SELECT supplier_code, supplier_country, COUNT(*) AS n FROM import_lines GROUP BY 1, 2)
         QUALIFY ROW_NUMBER() OVER (PARTITION BY supplier_code ORDER BY n DESC, supplier_country) = 1)
SELECT g.supplier_code, ctry.supplier_country, g.imports,
       CAST(ROUND(g.goods, 2) AS DECIMAL(26,2)) AS goods_usd,
       CAST(ROUND(COALESCE(ch.charges, 0), 2) AS DECIMAL(26,2)) AS charges_usd
FROM g JOIN ctry ON ctry.supplier_code = g.supplier_code LEFT JOIN ch ON ch.supplier_code = g.supplier_code"""

IMPORT_LEAD_TIME_SQL = f"""
WITH i AS (
  SELECT import_id, MIN(ordered_on) AS ordered_on, MIN(supplier_country) AS supplier_country,
         CASE WHEN COUNT(arrived_on) = COUNT(*) THEN MAX(arrived_on) END AS arrived_on
  FROM import_lines GROUP BY import_id),
d AS (SELECT supplier_country, CAST(date_trunc('quarter', ordered_on) AS DATE) AS quarter,
             CASE WHEN arrived_on IS NOT NULL THEN date_diff('day', ordered_on, arrived_on) END AS days FROM i)
SELECT supplier_country, quarter, COUNT(*) AS imports, COUNT(days) AS arrived,
       CAST({rdiv("CAST(SUM(days) AS HUGEINT)", "COUNT(days)", 2)} AS DECIMAL(10,2)) AS avg_days,
       CAST(MAX(days) AS INTEGER) AS max_days
FROM d GROUP BY supplier_country, quarter"""

CUSTOMS_CODE_MATRIX_SQL = """
WITH c AS (SELECT DISTINCT lower(trim(category)) AS category FROM base_products)
SELECT k.iso_code, c.category, 'HS-' || k.iso_code || '-' || upper(left(c.category, 3)) AS customs_code
FROM countries k CROSS JOIN c"""

ASSIGN_CUSTOMS_CODE_SQL = f"""
WITH m AS ({CUSTOMS_CODE_MATRIX_SQL}),
i AS (SELECT import_id, MIN(supplier_country) AS supplier_country FROM import_lines GROUP BY import_id),
own AS (SELECT iso_code, MIN(customs_code) AS code FROM m GROUP BY iso_code)
SELECT i.import_id, i.supplier_country, COALESCE(own.code, (SELECT MIN(customs_code) FROM m)) AS customs_code,
       own.code IS NULL AS fallback
FROM i LEFT JOIN own ON own.iso_code = i.supplier_country"""

_LOTS = """lots AS (SELECT lot_code, import_line_id, product_code, quantity, lot_expires_on FROM import_lines
             QUALIFY ROW_NUMBER() OVER (PARTITION BY lot_code ORDER BY import_line_id) = 1)"""

_BALANCES = f"""{_LOTS},
mv AS (SELECT DISTINCT ON (movement_id) * FROM stock_movements),
agg AS (SELECT lot_code, COUNT(*) AS movements,
               SUM(CASE WHEN lower(trim(movement_type)) = 'salida' THEN -quantity ELSE quantity END) AS balance
        FROM mv GROUP BY lot_code),
bal AS (SELECT l.lot_code, COALESCE(a.movements, 0) AS movements, CAST(COALESCE(a.balance, 0) AS DECIMAL(24,2)) AS balance
        FROM lots l LEFT JOIN agg a ON a.lot_code = l.lot_code)"""

STOCK_BALANCE_SQL = f"WITH {_BALANCES}\nSELECT lot_code, movements, balance FROM bal"

STOCK_BY_PRODUCT_SQL = f"""
WITH {_BALANCES},
per AS (SELECT l.product_code, COUNT(*) AS lots, SUM(l.quantity) AS received, SUM(b.balance) AS on_hand
        FROM lots l JOIN bal b ON b.lot_code = l.lot_code GROUP BY l.product_code)
SELECT p.product_code, COALESCE(per.lots, 0) AS lots, CAST(COALESCE(per.received, 0) AS DECIMAL(24,2)) AS received,
       CAST(COALESCE(per.on_hand, 0) AS DECIMAL(24,2)) AS on_hand
FROM (SELECT DISTINCT product_code FROM base_products) p LEFT JOIN per ON per.product_code = p.product_code"""

LOT_EXPIRY_WATCH_SQL = f"""
WITH {_BALANCES}
SELECT l.lot_code, l.product_code, l.lot_expires_on, CAST(l.lot_expires_on - DATE '2025-12-31' AS INTEGER) AS days_left, b.balance
FROM lots l JOIN bal b ON b.lot_code = l.lot_code
WHERE l.lot_expires_on BETWEEN DATE '2025-12-31' AND DATE '2025-12-31' + INTERVAL 90 DAY AND b.balance > 0"""

MOVEMENT_TYPE_RECODE_SQL = """
SELECT movement_type, canonical,
       CAST(CASE canonical WHEN 'salida' THEN -1 WHEN 'desconocido' THEN 0 ELSE 1 END AS INTEGER) AS sign, rows
FROM (SELECT movement_type,
             CASE WHEN lower(trim(movement_type)) IN ('entrada', 'salida', 'ajuste') THEN lower(trim(movement_type))
                  ELSE 'desconocido' END AS canonical,
             COUNT(*) AS rows
      FROM stock_movements GROUP BY movement_type)"""

MOVEMENTS_WITH_KNOWN_LOT_SQL = """
SELECT movement_id, lot_code, movement_type, quantity, moved_at FROM stock_movements m
WHERE lot_code IN (SELECT lot_code FROM import_lines)"""

RESOLVE_LOT_IDS_SQL = f"""
WITH {_LOTS}
SELECT m.movement_id, l.import_line_id AS lot_id, l.product_code, m.quantity
FROM stock_movements m JOIN lots l ON l.lot_code = m.lot_code"""

PRODUCT_SALES_VS_STOCK_SQL = over_mart(f"""
, {_BALANCES},
per AS (SELECT l.product_code, SUM(l.quantity) AS received, SUM(b.balance) AS on_hand
        FROM lots l JOIN bal b ON b.lot_code = l.lot_code GROUP BY l.product_code),
sold AS (SELECT product_code, SUM(quantity) AS units FROM mart GROUP BY product_code)
SELECT p.product_code, CAST(COALESCE(s.units, 0) AS DECIMAL(24,2)) AS units_sold,
       CAST(COALESCE(per.received, 0) AS DECIMAL(24,2)) AS received, CAST(COALESCE(per.on_hand, 0) AS DECIMAL(24,2)) AS on_hand,
       COALESCE(s.units, 0) > COALESCE(per.received, 0) AS oversold
FROM (SELECT DISTINCT product_code FROM base_products) p LEFT JOIN per ON per.product_code = p.product_code
LEFT JOIN sold s ON s.product_code = p.product_code""")

DAILY_SALES_STREAM_SQL = """
WITH l AS (SELECT DISTINCT line_id, order_id, subtotal_local FROM order_lines)
SELECT o.site_id, CAST(o.ordered_at AS DATE) AS order_date, COUNT(*) AS lines,
       CAST(SUM(l.subtotal_local) AS DECIMAL(26,4)) AS revenue_local
FROM l JOIN sale_orders o ON o.order_id = l.order_id GROUP BY 1, 2"""

STOCK_DAYS_OF_COVER_SQL = over_mart(f"""
, {_BALANCES},
per AS (SELECT l.product_code, SUM(b.balance) AS on_hand
        FROM lots l JOIN bal b ON b.lot_code = l.lot_code GROUP BY l.product_code),
stock AS (SELECT p.product_code, CAST(COALESCE(per.on_hand, 0) AS DECIMAL(24,2)) AS on_hand
          FROM (SELECT DISTINCT product_code FROM base_products) p LEFT JOIN per ON per.product_code = p.product_code),
recent AS (SELECT product_code, SUM(quantity) AS units FROM mart
           WHERE order_date BETWEEN (SELECT MAX(order_date) FROM mart) - 89 AND (SELECT MAX(order_date) FROM mart)
           GROUP BY product_code)
SELECT s.product_code, s.on_hand, CAST(COALESCE(r.units, 0) AS DECIMAL(24,2)) AS units_sold,
       CAST({rdiv("CAST(COALESCE(r.units, 0) * 100 AS HUGEINT)", "9000", 4)} AS DECIMAL(20,4)) AS avg_daily_units,
       CASE WHEN r.units > 0 THEN CAST({rdiv("CAST(greatest(s.on_hand, 0) * 100 AS HUGEINT) * 90", "CAST(r.units * 100 AS HUGEINT)", 1)}
                                       AS DECIMAL(20,1)) END AS days_of_cover
FROM stock s LEFT JOIN recent r ON r.product_code = s.product_code""")

SUPPLIER_COST_DRIFT_SQL = f"""
WITH g AS (SELECT product_code, supplier_code, CAST(date_trunc('month', ordered_on) AS DATE) AS month,
                  COUNT(*) AS lines, SUM(quantity) AS units,
                  CAST(SUM(subtotal_usd) * 10000 AS HUGEINT) AS g4, CAST(SUM(quantity) * 100 AS HUGEINT) AS u2
           FROM import_lines GROUP BY 1, 2, 3),
c AS (SELECT *, CAST({rdiv("g4", "100 * u2", 4)} AS DECIMAL(16,4)) AS unit_cost_usd FROM g),
p AS (SELECT *, LAG(unit_cost_usd) OVER (PARTITION BY product_code, supplier_code ORDER BY month) AS prev_unit_cost_usd
      FROM c)
SELECT product_code, supplier_code, month, lines, CAST(units AS DECIMAL(24,2)) AS units, unit_cost_usd,
       prev_unit_cost_usd,
       CAST({rdiv("CAST((unit_cost_usd - prev_unit_cost_usd) * 10000 AS HUGEINT) * 100",
                  "CAST(prev_unit_cost_usd * 10000 AS HUGEINT)", 2)} AS DECIMAL(12,2)) AS change_pct
FROM p"""

ORDER_FULFILMENT_SQL = """
SELECT o.order_id, o.status_code, COUNT(s.shipment_id) AS shipments, MIN(s.created_at) AS shipped_at,
       CASE WHEN COUNT(s.shipment_id) = 0 THEN 'waiting'
            WHEN MIN(s.created_at) AT TIME ZONE 'UTC' - o.ordered_at > INTERVAL 72 HOUR THEN 'late' ELSE 'on_time' END AS fulfilment
FROM sale_orders o LEFT JOIN shipments s ON s.order_id = o.order_id
GROUP BY o.order_id, o.status_code, o.ordered_at"""
