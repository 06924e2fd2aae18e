-- Stock held only at the satellite store: keep about a quarter, send the rest.
WITH stock AS (
    SELECT code, sum(CASE WHEN branchId = 3 THEN available ELSE 0 END) AS sat_available,
           sum(CASE WHEN branchId = 5 THEN available ELSE 0 END) AS main_available
    FROM (SELECT DISTINCT * FROM api_stock WHERE branchId < 6 AND available > 0) GROUP BY code
), sales AS (
    SELECT item_code,
           sum(CASE WHEN sat THEN item_qty ELSE 0 END) AS sat_sales_90,
           sum(CASE WHEN NOT sat THEN item_qty ELSE 0 END) AS main_sales_90
    FROM (SELECT item_code, item_qty,
                 coalesce(freight_description = 'Click & Collect - Northgate' OR branch = 'Northgate Store', false) AS sat
          FROM sales_lines
          WHERE item_code IS NOT NULL AND created_date > TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 90 DAY)
    GROUP BY item_code
), cands AS (
    SELECT p.code, p.product_name, p.brand, coalesce(s.sat_available, 0) AS sat_available,
           coalesce(s.main_available, 0) AS main_available, coalesce(l.sat_sales_90, 0) AS sat_sales_90,
           coalesce(l.main_sales_90, 0) AS main_sales_90
    FROM product_export p LEFT JOIN stock s ON p.code = s.code LEFT JOIN sales l ON p.code = l.item_code
    WHERE p.stock_avail > 1 AND p.brand IS DISTINCT FROM 'Packaging'
      AND NOT regexp_matches(coalesce(p.product_name, ''), 'Demo|demo|DEMO|rental|Rental|RENTAL|RENTL|misc|Misc|MISC|Shipping')
)
SELECT code, product_name, brand, sat_available, main_available, sat_sales_90, main_sales_90,
       round_even(sat_available * 0.25 + 0.1, 0) AS keep,
       sat_available - round_even(sat_available * 0.25 + 0.1, 0) AS send
FROM cands WHERE sat_available > 1 AND main_available = 0
