-- Products without a description, by stock priority, excluding packaging,
-- demo/rental/misc/shipping names and the listing exclusion sheet.
SELECT CAST(CASE WHEN coalesce(soh, 0) > 0 THEN 1
                 WHEN coalesce(soh, 0) < 1 AND coalesce(incoming_stock, 0) > 0 THEN 2
                 ELSE 3 END AS INTEGER) AS priority,
       brand, code, product_name, soh, incoming_stock,
       'Please confirm' AS confirm_description, 'Please confirm' AS confirm_images
FROM product_export
WHERE description IS NULL
  AND brand IS DISTINCT FROM 'Packaging'
  AND NOT regexp_matches(coalesce(product_name, ''), 'Demo|demo|DEMO|rental|Rental|RENTAL|RENTL|misc|Misc|MISC|Shipping')
  AND code NOT IN (SELECT key FROM ref_lookups WHERE lookup = 'listing_exclusion')
