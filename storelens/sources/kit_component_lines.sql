-- One row per component of each saved kit document.
WITH exploded AS (
    SELECT product.id AS kit_id, product.code AS kit_code, product.name AS kit_name,
           unnest(product.components) AS c
    FROM api_boms
)
SELECT kit_id, kit_code, kit_name, c.id AS component_id, c.code AS component_code, c.name AS component_name, c.qty AS qty
FROM exploded
