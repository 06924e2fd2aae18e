-- PO numbers per (supplier type, supplier) of the reorder plan, from 100000.
WITH velocity AS (
    SELECT item_code, a AS sales_30, a + b AS sales_90, a + b + c AS sales_180,
           0.5 * a + 0.3 * b + 0.2 * c AS weighted_avg, (a + b + c) / 6.0 AS simple_avg,
           CAST(last_age AS INTEGER) AS days_since_last_sale
    FROM (
        SELECT item_code,
               sum(CASE WHEN age <= 30 THEN item_qty ELSE 0 END) AS a,
               sum(CASE WHEN age > 30 AND age <= 90 THEN item_qty ELSE 0 END) AS b,
               sum(CASE WHEN age > 90 THEN item_qty ELSE 0 END) AS c,
               min(age) AS last_age
        FROM (SELECT item_code, item_qty,
                     floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(created_date)) / 86400000000.0) AS age
              FROM sales_lines WHERE item_code IS NOT NULL)
        WHERE age <= 180 GROUP BY item_code)
), purchases AS (
    SELECT item_code,
           sum(CASE WHEN age <= 30 THEN item_qty ELSE 0 END) AS po_30,
           sum(CASE WHEN age <= 90 THEN item_qty ELSE 0 END) AS po_90,
           sum(CASE WHEN age <= 180 THEN item_qty ELSE 0 END) AS po_180,
           CAST(min(CASE WHEN item_qty_moved IS NOT NULL AND item_qty_moved <> 0 THEN age END) AS INTEGER) AS days_since_last_moved_po
    FROM (SELECT item_code, item_qty, item_qty_moved,
                 floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(created_date)) / 86400000000.0) AS age
          FROM purchase_lines WHERE item_code IS NOT NULL)
    GROUP BY item_code
), turns AS (
    SELECT nullif(lower(translate(key, chr(65279) || chr(13) || ' -()/$', '')), '') AS brand_key,
           min(TRY_CAST(value AS INTEGER)) AS stock_turn
    FROM ref_lookups WHERE lookup = 'stock_turn' GROUP BY 1
), types AS (
    SELECT key AS supplier, min(value) AS supplier_type FROM ref_lookups WHERE lookup = 'supplier_type' GROUP BY key
), cands AS (
    SELECT p.code, p.product_name, p.brand, p.supplier, ty.supplier_type, v.sales_30, v.sales_90, v.sales_180,
           round_even(coalesce(v.weighted_avg, 0) * 100, 0) / 100 AS weighted_avg,
           v.sales_30 - coalesce(p.stock_avail, 0) - coalesce(p.incoming_stock, 0) AS need_1m,
           v.sales_90 - coalesce(p.stock_avail, 0) - coalesce(p.incoming_stock, 0) AS need_3m,
           v.sales_180 - coalesce(p.stock_avail, 0) - coalesce(p.incoming_stock, 0) AS need_6m,
           CAST(t.stock_turn AS INTEGER) AS stock_turn,
           CAST(ceil(round_even(coalesce(v.weighted_avg, 0) * 100, 0) / 100 * t.stock_turn) AS BIGINT) AS target_qty,
           round_even(coalesce(p.stock_avail, 0) / nullif(coalesce(v.weighted_avg, 0), 0) * 100, 0) / 100 AS cover_months,
           coalesce(u.po_30, 0) AS po_30, coalesce(u.po_90, 0) AS po_90, coalesce(u.po_180, 0) AS po_180
    FROM product_export p
    JOIN velocity v ON p.code = v.item_code
    LEFT JOIN purchases u ON p.code = u.item_code
    LEFT JOIN turns t ON nullif(lower(translate(p.brand, chr(65279) || chr(13) || ' -()/$', '')), '') = t.brand_key
    LEFT JOIN types ty ON p.supplier = ty.supplier
    WHERE v.sales_180 > 0 AND p.code IS DISTINCT FROM 'miscitem'
      AND NOT regexp_matches(coalesce(p.product_name, ''), 'Demo|demo|DEMO|rental|Rental|RENTAL|RENTL|misc|Misc|MISC|Shipping')
), numbers AS (
    SELECT supplier_type, supplier,
           CAST(100000 + dense_rank() OVER (ORDER BY supplier_type ASC NULLS LAST, supplier ASC NULLS LAST) - 1 AS BIGINT) AS po_number
    FROM (SELECT DISTINCT supplier_type, supplier FROM cands)
), plan AS (
    SELECT c.code, c.product_name, c.brand, c.supplier, c.supplier_type, n.po_number, 'PO-' || CAST(n.po_number AS VARCHAR) AS order_ref,
           c.sales_30, c.sales_90, c.sales_180, c.weighted_avg, c.need_1m, c.need_3m, c.need_6m, c.stock_turn, c.target_qty,
           c.cover_months, c.po_30, c.po_90, c.po_180
    FROM cands c LEFT JOIN numbers n
      ON c.supplier_type IS NOT DISTINCT FROM n.supplier_type AND c.supplier IS NOT DISTINCT FROM n.supplier
)
SELECT supplier_type, supplier, po_number, 'PO-' || CAST(po_number AS VARCHAR) AS order_ref FROM numbers
