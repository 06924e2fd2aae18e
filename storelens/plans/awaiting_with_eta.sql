-- Awaiting lines whose open PO has an ETA, with the customer promise date.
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
), open_pos AS (
    SELECT id AS po_id, reference AS po_reference,
           nullif(lower(translate(reference, chr(13) || chr(10) || chr(9) || ' -()/$', '')), '') AS po_key,
           stage AS po_stage, estimatedArrivalDate AS po_eta
    FROM api_purchase_orders
    WHERE status = 'APPROVED' AND fullyReceivedDate IS NULL
), matched AS (
    SELECT w.*, p.po_id, p.po_reference, p.po_stage, p.po_eta
    FROM waiting w
    LEFT JOIN open_pos p
      ON nullif(lower(translate(w.po_text, chr(13) || chr(10) || chr(9) || ' -()/$', '')), '') = p.po_key
)
SELECT line_id, reference, stage, so_eta, code, bo_qty, po_reference, po_stage, po_eta,
       strftime(CAST(po_eta AS DATE) + INTERVAL 3 DAY, '%d/%m/%Y') AS customer_eta
FROM matched
WHERE stage IN ('Awaiting Supplier (PO Pending)', 'Awaiting Supplier (Existing PO)') AND po_eta IS NOT NULL
