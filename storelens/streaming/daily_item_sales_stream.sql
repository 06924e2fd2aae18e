-- Per-item, per-day sales totals over the whole sales-line table.
SELECT item_code, CAST(created_date AS DATE) AS sale_date,
       sum(item_qty) AS qty, sum(item_qty_moved) AS qty_moved, count(*) AS lines,
       coalesce(sum(item_total_discount), 0) AS discount
FROM sales_lines
WHERE item_code IS NOT NULL
GROUP BY item_code, CAST(created_date AS DATE)
