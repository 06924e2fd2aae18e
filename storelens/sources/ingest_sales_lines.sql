-- Sales lines with an item code, plus their sale date.
SELECT *, CAST(created_date AS DATE) AS sale_date FROM sales_lines
WHERE item_code IS NOT NULL AND trim(item_code) <> ''
