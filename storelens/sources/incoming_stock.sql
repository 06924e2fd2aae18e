-- Quantity on order per code across open POs.
WITH incoming AS (
    SELECT l.code AS code, sum(l.qty) AS incoming
    FROM (SELECT unnest(lineItems) AS l FROM api_purchase_orders WHERE status = 'APPROVED' AND fullyReceivedDate IS NULL)
    WHERE l.code IS NOT NULL AND l.qty > 0
    GROUP BY l.code
)
SELECT code, incoming FROM incoming
