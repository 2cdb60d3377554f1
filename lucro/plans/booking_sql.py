"""SQL stating what the booking jobs return; the tests compare both."""

BUILD_LISTINGS_SQL = """
WITH p AS (SELECT product_code, arg_min(product_name, product_id) AS name FROM base_products WHERE active GROUP BY product_code),
l AS (SELECT product_code, site_id, MIN(listing_id) AS id, arg_min(brand_name, listing_id) AS brand
      FROM listings WHERE product_code IS NOT NULL GROUP BY product_code, site_id)
SELECT p.product_code, s.site_id, CASE WHEN l.id IS NULL THEN s.brand_name ELSE l.brand END AS brand_name,
       p.name AS commercial_name, l.id AS existing_listing_id, l.id IS NULL AS created
FROM p CROSS JOIN web_sites s LEFT JOIN l ON l.product_code = p.product_code AND l.site_id = s.site_id
WHERE s.status = 'activo'"""

ASSIGN_COURIER_SQL = """
SELECT o.order_id, k.courier_id, k.courier_name, s.currency_code, format('GU-{:010d}', o.order_id) AS waybill_code
FROM sale_orders o JOIN web_sites s ON s.site_id = o.site_id
JOIN couriers k ON k.country_id = s.country_id AND k.active
WHERE NOT EXISTS (SELECT 1 FROM couriers x WHERE x.active AND x.country_id = k.country_id AND x.courier_id < k.courier_id)"""

BOOK_ORDERS_SQL = f"""
WITH l AS (SELECT DISTINCT line_id, order_id, listing_id, quantity FROM order_lines),
priced AS (
  SELECT l.line_id, l.order_id, l.quantity, p.price FROM l JOIN sale_orders o ON o.order_id = l.order_id
  LEFT JOIN price_history p ON p.listing_id = l.listing_id AND p.valid_from <= CAST(o.ordered_at AS DATE)
       AND (p.valid_to IS NULL OR CAST(o.ordered_at AS DATE) < p.valid_to)
  QUALIFY row_number() OVER (PARTITION BY l.line_id, l.order_id ORDER BY p.valid_from DESC, p.price_id) = 1
), g AS (
  SELECT order_id, bool_or(quantity <= 0) AS bad, bool_or(price IS NULL) AS unpriced, SUM(quantity * price) AS gross
  FROM priced GROUP BY order_id
), c AS (
  SELECT order_id, SUM(amount) AS costs FROM order_costs
  WHERE lower(trim(cost_type)) IN ('envío', 'permiso sanitario') GROUP BY order_id
), x AS (
  SELECT o.order_id, g.gross, g.gross * t.tax_rate AS tax, COALESCE(c.costs, 0) AS costs, k.courier_id,
         CASE WHEN t.country_id IS NULL THEN 'unknown_site' WHEN g.order_id IS NULL THEN 'no_lines'
              WHEN g.bad THEN 'bad_quantity' WHEN g.unpriced THEN 'no_price'
              WHEN k.order_id IS NULL THEN 'no_courier' ELSE 'booked' END AS status
  FROM sale_orders o LEFT JOIN web_sites s ON s.site_id = o.site_id LEFT JOIN countries t ON t.country_id = s.country_id
  LEFT JOIN g ON g.order_id = o.order_id LEFT JOIN c ON c.order_id = o.order_id
  LEFT JOIN ({ASSIGN_COURIER_SQL}) k ON k.order_id = o.order_id
)
SELECT order_id, status,
       CASE WHEN status = 'booked' THEN CAST(ROUND(gross, 4) AS DECIMAL(26,4)) END AS gross_total,
       CASE WHEN status = 'booked' THEN CAST(ROUND(tax, 4) AS DECIMAL(26,4)) END AS tax_total,
       CASE WHEN status = 'booked' THEN CAST(ROUND(costs, 4) AS DECIMAL(26,4)) END AS cost_total,
       CASE WHEN status = 'booked' THEN CAST(ROUND(gross + tax + costs, 4) AS DECIMAL(26,4)) END AS net_total,
       CASE WHEN status = 'booked' THEN courier_id END AS courier_id
FROM x"""

REGISTER_IMPORTS_SQL = """
WITH codes AS (SELECT DISTINCT c.iso_code, 'HS-' || c.iso_code || '-' || upper(left(lower(trim(p.category)), 3)) AS code
               FROM countries c CROSS JOIN base_products p),
r AS (SELECT quote_currency, rate FROM fx_rates WHERE valid_to IS NULL
      QUALIFY row_number() OVER (PARTITION BY quote_currency ORDER BY valid_from DESC, rate_id) = 1),
g AS (
  SELECT import_id, MIN(supplier_code) AS supplier_code, MIN(supplier_country) AS country, MIN(local_currency) AS currency,
         COUNT(DISTINCT lot_code) AS lots, SUM(quantity * unit_cost_usd) AS goods,
         COUNT(DISTINCT CASE WHEN lot_code NOT IN (SELECT lot_code FROM stock_movements
               WHERE lower(trim(movement_type)) = 'entrada' AND lot_code IS NOT NULL) THEN lot_code END) AS needs
  FROM import_lines GROUP BY import_id
), h AS (
  SELECT import_id, SUM(CASE WHEN is_percentage THEN 100 ELSE 1 END * type_value) AS charges FROM import_charges
  WHERE lower(trim(charge_type)) IN ('flete', 'seguro', 'arancel') GROUP BY import_id
)
SELECT g.import_id, g.supplier_code,
       COALESCE((SELECT MIN(code) FROM codes WHERE iso_code = g.country), (SELECT MIN(code) FROM codes)) AS customs_code,
       r.rate AS fx_rate, g.lots, CAST(ROUND(g.goods, 4) AS DECIMAL(26,4)) AS goods_usd,
       CAST(ROUND(CAST(g.goods AS DECIMAL(22,6)) * r.rate, 4) AS DECIMAL(26,4)) AS goods_local,
       CAST(ROUND(CAST(COALESCE(h.charges, 0) AS DECIMAL(22,4)) * r.rate, 4) AS DECIMAL(26,4)) AS charges_local,
       CASE WHEN r.rate IS NULL THEN 0 ELSE g.needs END AS receipts
FROM g LEFT JOIN r ON r.quote_currency = g.currency LEFT JOIN h ON h.import_id = g.import_id"""
