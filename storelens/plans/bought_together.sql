-- Pairs of products in at least five common orders, with their lift.
WITH lines AS (
    SELECT DISTINCT order_ref, item_code AS item FROM sales_lines
    WHERE item_qty > 0 AND lower(trim(item_code)) <> 'miscitem'
), items AS (
    SELECT item, count(*) AS orders FROM lines GROUP BY item
), pairs AS (
    SELECT a.item AS item_a, b.item AS item_b, count(*) AS orders
    FROM lines a JOIN lines b ON a.order_ref = b.order_ref AND a.item < b.item
    GROUP BY ALL HAVING count(*) >= 5
), kits AS (
    SELECT list_transform(product.components, lambda c: c.code) AS codes FROM api_boms
)
SELECT item_a, item_b, p.orders, a.orders AS orders_a, b.orders AS orders_b,
       p.orders * (SELECT count(DISTINCT order_ref) FROM lines)::DOUBLE / (a.orders * b.orders) AS lift,
       EXISTS (SELECT 1 FROM kits WHERE list_contains(codes, item_a) AND list_contains(codes, item_b)) AS in_kit
FROM pairs p JOIN items a ON a.item = item_a JOIN items b ON b.item = item_b
