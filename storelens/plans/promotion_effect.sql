-- Sales during each product's special against the equally long time before it.
WITH specials AS (
    SELECT code, product_name, brand, special_start_date AS s,
           least(special_start_date + to_days(special_days), TIMESTAMP '2026-07-01 00:00:00') AS e
    FROM product_export
    WHERE special_start_date < TIMESTAMP '2026-07-01 00:00:00' AND special_days > 0
), lengths AS (
    SELECT *, epoch_us(e) - epoch_us(s) AS micros FROM specials
), sales AS (
    SELECT item_code, epoch_us(created_date) AS sold_at, coalesce(item_qty, 0) AS units,
           coalesce(item_price * item_qty, 0)
               - CASE WHEN item_qty < 0 THEN -1 ELSE 1 END * coalesce(item_total_discount, 0) AS revenue
    FROM sales_lines
), sums AS (
    SELECT code, any_value(product_name) AS product_name, any_value(brand) AS brand,
           any_value(micros) / 86400000000.0 AS days,
           coalesce(sum(units) FILTER (WHERE sold_at < epoch_us(s)), 0) AS units_before,
           coalesce(sum(units) FILTER (WHERE sold_at >= epoch_us(s)), 0) AS units_during,
           coalesce(sum(revenue) FILTER (WHERE sold_at < epoch_us(s)), 0) AS revenue_before,
           coalesce(sum(revenue) FILTER (WHERE sold_at >= epoch_us(s)), 0) AS revenue_during
    FROM lengths LEFT JOIN sales ON item_code = code AND sold_at >= epoch_us(s) - micros AND sold_at < epoch_us(e)
    GROUP BY code
)
SELECT *, CASE WHEN units_before > 0 THEN units_during / units_before - 1 END AS units_uplift,
       CASE WHEN revenue_before > 0 THEN revenue_during / revenue_before - 1 END AS revenue_uplift
FROM sums
