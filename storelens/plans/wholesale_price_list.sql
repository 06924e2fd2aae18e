-- Products sold wholesale, brand lower-cased.
SELECT lower(brand) AS brand, code, product_name, retail_nzd_incl, wholesale_nzd_excl, soh
FROM product_export
WHERE wholesale_nzd_excl > 0
