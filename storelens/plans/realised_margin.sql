-- Margin earned per month and brand, after discounts, returns and tax.
WITH lines AS (
    SELECT CAST(date_trunc('month', s.created_date) AS DATE) AS month,
           nullif(lower(translate(p.brand, chr(65279) || chr(13) || ' -()/$', '')), '') AS brand_key,
           s.item_qty, s.item_price, p.average_landed_cost AS landed,
           (s.item_price * s.item_qty - sign(s.item_qty + 0.5 * CAST(s.item_qty = 0 AS INT)) * coalesce(s.item_total_discount, 0)) / 1.15 AS revenue
    FROM sales_lines s LEFT JOIN product_export p ON p.code = s.item_code
), sums AS (
    SELECT month, brand_key, coalesce(sum(item_qty), 0) AS units, coalesce(sum(revenue), 0) AS revenue,
           coalesce(sum(revenue) FILTER (WHERE landed > 0), 0) AS costed_revenue,
           coalesce(sum(landed * item_qty) FILTER (WHERE landed > 0 AND item_price IS NOT NULL), 0) AS cost
    FROM lines GROUP BY month, brand_key
)
SELECT *, CASE WHEN costed_revenue > 0 THEN 1 - cost / costed_revenue END AS margin FROM sums
