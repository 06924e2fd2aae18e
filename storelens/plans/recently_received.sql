-- Positive PO lines fully received in the last eight days, with brand.
SELECT CASE WHEN regexp_matches(p.style_code, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
            THEN TRY_CAST(p.style_code AS DOUBLE) END AS style_code_num,
       p.brand, l.item_code, l.item_name, l.item_qty, l.fully_received
FROM purchase_lines l LEFT JOIN product_export p ON p.code = l.item_code
WHERE l.fully_received > TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 8 DAY AND l.item_qty > 0
