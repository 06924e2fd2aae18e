-- Three clearance tiers per product from RRP, landed cost and cost.
WITH h AS (
    SELECT code, coalesce(retail_nzd_incl, 0) - 1.15 * coalesce(average_landed_cost, 0) AS h,
           1.15 * coalesce(cost_nzd_excl, 0) AS tc
    FROM product_export
)
SELECT code,
       round_even((0.66 * h + tc) * 100, 0) / 100 AS t1,
       round_even((0.33 * h + tc) * 100, 0) / 100 AS t2,
       round_even(tc * 1.02 * 100, 0) / 100 AS t3
FROM h
