-- A distributor's SKU template filled with incoming stock and SOH for brand 'gortrilo'.
WITH brand_rows AS (
    SELECT supplier_code AS sku, count(*) AS n, sum(coalesce(incoming_stock, 0)) AS incoming_qty, sum(coalesce(soh, 0)) AS soh
    FROM product_export
    WHERE nullif(lower(translate(brand, chr(10) || chr(13) || ' -()/', '')), '') = 'gortrilo'
    GROUP BY supplier_code
)
SELECT t.key AS sku, t.value AS product_name, b.incoming_qty, b.soh
FROM ref_lookups t LEFT JOIN brand_rows b ON t.key = b.sku
WHERE t.lookup = 'brand_template'
