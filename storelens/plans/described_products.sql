-- Products that already have a web description.
SELECT code, product_name, brand, description FROM product_export WHERE description IS NOT NULL
