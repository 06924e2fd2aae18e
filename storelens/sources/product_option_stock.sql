-- Stock per option of each public product; a product without options gives one empty row.
WITH exploded AS (
    SELECT id AS product_id, name AS product_name,
           unnest(CASE WHEN productOptions IS NULL OR len(productOptions) = 0 THEN [NULL] ELSE productOptions END) AS o
    FROM api_products WHERE status = 'Public'
)
SELECT product_id, product_name, o.id AS option_id, o.code AS code, o.stockOnHand AS stock_on_hand,
       o.stockAvailable AS stock_available
FROM exploded
