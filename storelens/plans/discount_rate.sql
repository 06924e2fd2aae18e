-- Discount as a share of line value per item over lines at most 178 days old.
WITH lines AS (
    SELECT item_code,
           CASE WHEN item_qty < 0 THEN -item_total_discount ELSE item_total_discount END AS discount,
           item_price * item_qty AS line_total
    FROM sales_lines
    WHERE item_code IS NOT NULL
      AND floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(created_date)) / 86400000000.0) <= 178
), sums AS (
    SELECT item_code, coalesce(sum(discount), 0) AS d, coalesce(sum(line_total), 0) AS t
    FROM lines GROUP BY item_code
)
SELECT item_code,
       coalesce(round_even(d / nullif(t, 0) * 100, 0) / 100, 0) AS discount_rate
FROM sums
