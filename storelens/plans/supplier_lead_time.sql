-- Per catalog supplier: received purchase lines and whole days from creation to full receipt.
WITH lines AS (
    SELECT l.item_code,
           floor((epoch_us(l.fully_received) - epoch_us(l.created_date)) / 86400000000.0) AS days
    FROM purchase_lines l
    WHERE l.fully_received IS NOT NULL AND l.item_qty > 0
), rows AS (
    SELECT p.supplier, lines.days FROM lines LEFT JOIN product_export p ON lines.item_code = p.code
)
SELECT supplier, count(*) AS received_lines, round_even(avg(days) * 100, 0) / 100 AS avg_days,
       CAST(min(days) AS INTEGER) AS min_days, CAST(max(days) AS INTEGER) AS max_days,
       round_even(sum(CASE WHEN days <= 14 THEN 1 ELSE 0 END) / count(*) * 10000, 0) / 10000 AS share_within_14_days
FROM rows GROUP BY supplier
