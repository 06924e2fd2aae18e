-- How many of each catalog kit can be assembled from component stock, the
-- limiting component, and whether the kit's listed availability is above it.
WITH stock AS (
    SELECT o.code AS code, sum(o.stockAvailable) AS available
    FROM (SELECT unnest(productOptions) AS o FROM api_products WHERE status = 'Public')
    WHERE o.code IS NOT NULL GROUP BY o.code
), lines AS (
    SELECT product.code AS kit_code, product.name AS kit_name, unnest(product.components) AS c FROM api_boms
), per_component AS (
    SELECT l.kit_code, l.kit_name, l.c.code AS component_code, p.stock_avail AS kit_stock_avail,
           CAST(floor(greatest(coalesce(s.available, 0), 0) / l.c.qty) AS BIGINT) AS builds
    FROM lines l JOIN product_export p ON l.kit_code = p.code LEFT JOIN stock s ON l.c.code = s.code
    WHERE l.c.qty > 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY kit_code ORDER BY builds, coalesce(component_code, '')) AS rn,
           count(*) OVER (PARTITION BY kit_code) AS components,
           min(kit_name) OVER (PARTITION BY kit_code) AS first_name
    FROM per_component
)
SELECT kit_code, first_name AS kit_name, components, builds AS buildable,
       nullif(coalesce(component_code, ''), '') AS limiting_component, kit_stock_avail,
       coalesce(kit_stock_avail > builds, false) AS overstated
FROM ranked WHERE rn = 1
