-- Waiting lines whose product has stock on hand.
WITH latest AS (
    SELECT * FROM api_sales_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_no DESC) = 1
), exploded AS (
    SELECT id AS order_id, reference, status, stage, company, firstName, lastName, internalComments,
           createdDate, estimatedDeliveryDate, dispatchedDate, branchId, distributionBranchId,
           unnest(lineItems) AS l
    FROM latest
), lines AS (
    SELECT l.id AS line_id, order_id, reference, status, stage, company, firstName AS first_name,
           lastName AS last_name, internalComments AS internal_comments, createdDate AS created_date,
           estimatedDeliveryDate AS so_eta, dispatchedDate AS dispatched_date, branchId, distributionBranchId,
           l.code AS code, l.name AS name, l.option2 AS po_text, l.qty AS qty, l.qtyShipped AS qty_shipped,
           l.holdingQty AS holding_qty,
           coalesce(l.qty, 0) - coalesce(l.qtyShipped, 0) - coalesce(l.holdingQty, 0) AS bo_qty,
           l.lineComments AS line_comments
    FROM exploded
), waiting AS (
    SELECT * FROM lines
    WHERE status = 'APPROVED' AND dispatched_date IS NULL AND bo_qty > 0
      AND stage IN ('Awaiting Supplier (PO Pending)', 'Awaiting Supplier (Existing PO)', 'Backorder')
), stock AS (
    SELECT o.code AS code, sum(o.stockAvailable) AS available, sum(o.stockOnHand) AS soh
    FROM (SELECT unnest(productOptions) AS o FROM api_products WHERE status = 'Public')
    WHERE o.code IS NOT NULL
    GROUP BY o.code
)
SELECT line_id, reference, stage, w.code, bo_qty, s.soh FROM waiting w JOIN stock s ON w.code = s.code
WHERE w.code <> 'miscitem' AND s.soh > 0
