-- Free stock, then dated purchase orders, shared among waiting lines, oldest order first.
WITH latest AS (
    SELECT * FROM api_sales_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_no DESC) = 1
), lines AS (
    SELECT id AS order_id, reference, company, status, stage, createdDate, dispatchedDate,
           estimatedDeliveryDate AS so_eta, unnest(lineItems) AS l
    FROM latest
), waiting AS (
    SELECT l.id AS line_id, order_id, reference, company, l.code AS code, so_eta, createdDate,
           coalesce(l.qty, 0) - coalesce(l.qtyShipped, 0) - coalesce(l.holdingQty, 0) AS bo_qty
    FROM lines
    WHERE status = 'APPROVED' AND dispatchedDate IS NULL AND l.code <> 'miscitem'
      AND stage IN ('Backorder', 'Awaiting Supplier (PO Pending)', 'Awaiting Supplier (Existing PO)')
), demand AS (
    SELECT *, sum(bo_qty) OVER (PARTITION BY code ORDER BY createdDate, line_id ROWS UNBOUNDED PRECEDING) AS upto
    FROM waiting WHERE bo_qty > 0
), held AS (
    SELECT l.code AS code, sum(l.holdingQty) AS held FROM lines
    WHERE dispatchedDate IS NULL AND l.holdingQty > 0 GROUP BY ALL
), options AS (
    SELECT unnest(productOptions) AS o FROM api_products WHERE status = 'Public'
), stock AS (
    SELECT o.code AS code, greatest(sum(coalesce(o.stockOnHand, 0)) - coalesce(any_value(held), 0), 0) AS free
    FROM options LEFT JOIN held ON held.code = o.code GROUP BY o.code
), po_lines AS (
    SELECT id, estimatedArrivalDate AS eta, unnest(lineItems) AS l FROM api_purchase_orders
    WHERE status = 'APPROVED' AND fullyReceivedDate IS NULL AND estimatedArrivalDate IS NOT NULL
), arrivals AS (
    SELECT l.code AS code, eta, sum(sum(l.qty)) OVER (PARTITION BY l.code ORDER BY eta) AS arrived
    FROM po_lines WHERE l.qty > 0 GROUP BY l.code, eta
), placed AS (
    SELECT d.*, coalesce(free, 0) AS free,
           coalesce((SELECT max(arrived) FROM arrivals a WHERE a.code = d.code), 0) AS incoming,
           (SELECT min(eta) FROM arrivals a WHERE a.code = d.code AND arrived + coalesce(free, 0) >= upto) AS last_eta
    FROM demand d LEFT JOIN stock USING (code)
)
SELECT line_id, order_id, reference, company, code, so_eta, bo_qty,
       least(upto, free) - least(upto - bo_qty, free) AS from_stock,
       least(upto, free + incoming) - least(upto - bo_qty, free + incoming)
           - (least(upto, free) - least(upto - bo_qty, free)) AS from_incoming,
       bo_qty - (least(upto, free + incoming) - least(upto - bo_qty, free + incoming)) AS short,
       CASE WHEN upto <= free THEN DATE '2026-07-01'
            WHEN upto <= free + incoming THEN CAST(last_eta AS DATE) + 3 END AS ready_on
FROM placed
