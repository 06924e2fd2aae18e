-- One row per line item of every saved sales order (latest saved copy per order).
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
)
SELECT line_id, order_id, reference, status, stage, company, created_date, so_eta, dispatched_date, code, name, po_text, qty, qty_shipped, holding_qty, bo_qty, line_comments FROM lines
