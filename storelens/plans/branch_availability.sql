-- Positive availability per code at branches 1-5; exact repeated rows count once.
WITH stock AS (
    SELECT DISTINCT * FROM api_stock WHERE branchId < 6 AND available > 0
), agg AS (
    SELECT code,
           sum(CASE WHEN branchId = 1 THEN available ELSE 0 END) AS avail_1,
           sum(CASE WHEN branchId = 2 THEN available ELSE 0 END) AS avail_2,
           sum(CASE WHEN branchId = 3 THEN available ELSE 0 END) AS avail_3,
           sum(CASE WHEN branchId = 4 THEN available ELSE 0 END) AS avail_4,
           sum(CASE WHEN branchId = 5 THEN available ELSE 0 END) AS avail_5
    FROM stock GROUP BY code
)
SELECT code, avail_1, avail_2, avail_3, avail_4, avail_5, avail_3 AS sat_available, avail_5 AS main_available
FROM agg
