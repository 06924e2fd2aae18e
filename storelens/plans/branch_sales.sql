-- 90-day quantity per item sold by the satellite store and by the main store.
WITH lines AS (
    SELECT item_code, item_qty,
           coalesce(freight_description = 'Click & Collect - Northgate' OR branch = 'Northgate Store', false) AS sat
    FROM sales_lines
    WHERE item_code IS NOT NULL AND created_date > TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 90 DAY
)
SELECT item_code,
       sum(CASE WHEN sat THEN item_qty ELSE 0 END) AS sat_sales_90,
       sum(CASE WHEN NOT sat THEN item_qty ELSE 0 END) AS main_sales_90
FROM lines
GROUP BY item_code
