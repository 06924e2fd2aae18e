-- Per brand: products, stock on hand and value, available stock, 30 and 180
-- day sales, and months of cover at the brand's weighted monthly sales.
WITH velocity AS (
    SELECT item_code, a AS sales_30, a + b + c AS sales_180, 0.5 * a + 0.3 * b + 0.2 * c AS weighted_avg
    FROM (
        SELECT item_code,
               sum(CASE WHEN age <= 30 THEN item_qty ELSE 0 END) AS a,
               sum(CASE WHEN age > 30 AND age <= 90 THEN item_qty ELSE 0 END) AS b,
               sum(CASE WHEN age > 90 THEN item_qty ELSE 0 END) AS c
        FROM (SELECT item_code, item_qty,
                     floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(created_date)) / 86400000000.0) AS age
              FROM sales_lines WHERE item_code IS NOT NULL)
        WHERE age <= 180 GROUP BY item_code)
), brands AS (
    SELECT p.brand, count(*) AS products, sum(coalesce(p.soh, 0)) AS soh,
           CAST(sum(CAST(round_even(coalesce(p.cost_nzd_excl, 0) * coalesce(p.soh, 0) * 100, 0) / 100 AS DECIMAL(24, 6))) AS DOUBLE) AS stock_value,
           sum(coalesce(p.stock_avail, 0)) AS stock_avail, sum(coalesce(v.sales_30, 0)) AS sales_30,
           sum(coalesce(v.sales_180, 0)) AS sales_180, sum(coalesce(v.weighted_avg, 0)) AS weighted_avg
    FROM product_export p LEFT JOIN velocity v ON p.code = v.item_code
    GROUP BY p.brand
)
SELECT brand, products, soh, stock_value, stock_avail, sales_30, sales_180,
       round_even(stock_avail / nullif(weighted_avg, 0) * 100, 0) / 100 AS cover_months
FROM brands
