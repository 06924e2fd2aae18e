-- Quantity purchased per item within 30, 90 and 180 days of as_of, and days
-- since the last purchase line (within 180 days) and the last one that moved stock.
WITH lines AS (
    SELECT item_code, item_qty, item_qty_moved,
           floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(created_date)) / 86400000000.0) AS age
    FROM purchase_lines
    WHERE item_code IS NOT NULL
)
SELECT item_code,
       sum(CASE WHEN age <= 30 THEN item_qty ELSE 0 END) AS po_30,
       sum(CASE WHEN age <= 90 THEN item_qty ELSE 0 END) AS po_90,
       sum(CASE WHEN age <= 180 THEN item_qty ELSE 0 END) AS po_180,
       CAST(min(CASE WHEN age <= 180 THEN age END) AS INTEGER) AS days_since_last_po,
       CAST(min(CASE WHEN item_qty_moved IS NOT NULL AND item_qty_moved <> 0 THEN age END) AS INTEGER) AS days_since_last_moved_po
FROM lines
GROUP BY item_code
