-- Sales per item in six 30-day bins counted back from the latest sale date
-- among lines at most 178 days old at as_of.
WITH lines AS (
    SELECT item_code, item_qty, CAST(created_date AS DATE) AS d
    FROM sales_lines
    WHERE item_code IS NOT NULL
      AND floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(created_date)) / 86400000000.0) <= 178
), latest AS (
    SELECT max(d) AS m FROM lines
), binned AS (
    SELECT item_code, item_qty, floor(datediff('day', d, m) / 30) AS bin FROM lines, latest
)
SELECT item_code,
       sum(CASE WHEN bin = 5 THEN item_qty ELSE 0 END) AS t_180,
       sum(CASE WHEN bin = 4 THEN item_qty ELSE 0 END) AS t_150,
       sum(CASE WHEN bin = 3 THEN item_qty ELSE 0 END) AS t_120,
       sum(CASE WHEN bin = 2 THEN item_qty ELSE 0 END) AS t_90,
       sum(CASE WHEN bin = 1 THEN item_qty ELSE 0 END) AS t_60,
       sum(CASE WHEN bin = 0 THEN item_qty ELSE 0 END) AS t_30
FROM binned
GROUP BY item_code
