-- Purchase lines with an item code, plus their creation day and received flag.
SELECT *, CAST(created_date AS DATE) AS created_day, fully_received IS NOT NULL AS received FROM purchase_lines
WHERE item_code IS NOT NULL AND trim(item_code) <> ''
