-- Catalog rows with a code that is present and occurs once, plus the snapshot date.
SELECT *, DATE '2026-07-01' AS snapshot_date FROM product_export
WHERE code IS NOT NULL AND trim(code) <> ''
  AND code IN (SELECT code FROM product_export GROUP BY code HAVING count(*) = 1)
