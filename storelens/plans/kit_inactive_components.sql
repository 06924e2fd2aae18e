-- Components of catalog kits whose code is not in the catalog.
WITH kit_lines AS (
    SELECT product.code AS kit_code, product.name AS kit_name, unnest(product.components) AS c FROM api_boms
)
SELECT c.id AS component_id, kit_code, kit_name, c.code AS component_code, c.name AS component_name, c.qty AS qty
FROM kit_lines
WHERE kit_code IN (SELECT code FROM product_export)
  AND NOT EXISTS (SELECT 1 FROM product_export p WHERE p.code = kit_lines.c.code)
