-- Stock on hand per product by the age of the receipts that brought it.
WITH receipts AS (
    SELECT item_code, item_qty_moved AS qty,
           floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(fully_received)) / 86400000000.0) AS age,
           coalesce(sum(item_qty_moved) OVER (PARTITION BY item_code ORDER BY fully_received DESC, order_ref
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS younger
    FROM purchase_lines
    WHERE fully_received <= TIMESTAMP '2026-07-01 00:00:00' AND item_qty_moved > 0
), on_hand AS (
    SELECT code, age, least(qty, soh - younger) AS qty
    FROM product_export JOIN receipts ON item_code = code
    WHERE soh > younger
), bands AS (
    SELECT code, sum(qty) AS known, max(age) AS oldest_days,
           coalesce(sum(qty) FILTER (WHERE age <= 90), 0) AS qty_90,
           coalesce(sum(qty) FILTER (WHERE age > 90 AND age <= 180), 0) AS qty_180,
           coalesce(sum(qty) FILTER (WHERE age > 180 AND age <= 365), 0) AS qty_365,
           coalesce(sum(qty) FILTER (WHERE age > 365), 0) AS qty_older
    FROM on_hand GROUP BY code
)
SELECT p.code, product_name, brand, soh, coalesce(qty_90, 0) AS qty_90, coalesce(qty_180, 0) AS qty_180,
       coalesce(qty_365, 0) AS qty_365, coalesce(qty_older, 0) AS qty_older,
       soh - coalesce(known, 0) AS qty_unknown, oldest_days,
       coalesce(cost_nzd_excl, 0) * (soh - coalesce(qty_90, 0) - coalesce(qty_180, 0)) AS aged_value
FROM product_export p LEFT JOIN bands USING (code)
WHERE soh > 0
