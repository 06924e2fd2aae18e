-- Uncovered backorders whose supplier feed shows stock, with the supplier and feed quantity.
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
), incoming AS (
    SELECT l.code AS code, sum(l.qty) AS incoming
    FROM (SELECT unnest(lineItems) AS l FROM api_purchase_orders WHERE status = 'APPROVED' AND fullyReceivedDate IS NULL)
    WHERE l.code IS NOT NULL AND l.qty > 0
    GROUP BY l.code
), short AS (
    SELECT w.line_id, w.reference, w.stage, w.code, w.bo_qty, s.available, coalesce(i.incoming, 0) AS incoming
    FROM waiting w JOIN stock s ON w.code = s.code LEFT JOIN incoming i ON w.code = i.code
    WHERE w.stage IS DISTINCT FROM 'Awaiting Supplier (PO Pending)' AND w.code <> 'miscitem'
),
feeds AS (
    SELECT DISTINCT TRY_CAST(key AS INTEGER) AS feed, value AS supplier FROM ref_lookups WHERE lookup = 'supplier_feed'
), brands AS (
    SELECT TRY_CAST(key AS INTEGER) AS feed, list(value) AS kept FROM ref_lookups WHERE lookup = 'feed_brand' GROUP BY 1
), parsed AS (
    SELECT r.line_no, r.feed, f.supplier, r.stock_code, r.description, r.brand, r.quantity AS qtext,
           CASE WHEN r.feed IN (0, 3, 4) AND regexp_matches(r.quantity, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(r.quantity AS DOUBLE)
                WHEN r.feed IN (1, 5) AND regexp_matches(regexp_replace(r.quantity, '\+$', ''), '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
                     THEN TRY_CAST(regexp_replace(r.quantity, '\+$', '') AS DOUBLE)
           END AS quantity
    FROM supplier_feed_rows r LEFT JOIN brands b ON r.feed = b.feed LEFT JOIN feeds f ON r.feed = f.feed
    WHERE b.kept IS NULL OR coalesce(list_contains(b.kept, r.brand), false)
), normalised AS (
    SELECT *, coalesce(CASE WHEN feed = 2 THEN qtext = 'AVAILABLE' ELSE quantity > 0 END, false) AS in_stock FROM parsed
), feed_rows AS (
    SELECT line_no, feed, supplier, stock_code, description, brand, quantity, in_stock,
           CASE WHEN in_stock THEN 'In stock with Supplier' ELSE 'Please contact us to enquire' END AS message
    FROM normalised
), supplier_stock AS (
    SELECT p.code, p.supplier, p.supplier_code, n.line_no, n.quantity, n.in_stock, p.stock_status_out AS old_message,
           coalesce(n.message, '') AS new_message
    FROM (SELECT *, nullif(lower(translate(supplier_code, chr(13) || chr(10) || ' -()/', '')), '') AS k
          FROM product_export WHERE supplier IN (SELECT supplier FROM feeds)) p
    LEFT JOIN (SELECT *, nullif(lower(translate(stock_code, chr(13) || chr(10) || ' -()/', '')), '') AS k FROM feed_rows) n
      ON p.supplier = n.supplier AND p.k = n.k
), availability AS (
    SELECT code, bool_or(in_stock) AS supplier_in_stock, max(quantity) AS feed_quantity,
           max(CASE WHEN in_stock THEN quantity END) AS in_stock_quantity
    FROM supplier_stock WHERE line_no IS NOT NULL GROUP BY code
), uncovered AS (
    SELECT line_id, reference, stage, code, bo_qty, available, incoming, -(available + incoming) AS to_order
    FROM short WHERE -(available + incoming) > 0
)
SELECT u.line_id, u.reference, u.code, u.bo_qty, u.to_order, p.supplier, a.in_stock_quantity AS feed_quantity
FROM uncovered u
JOIN availability a ON u.code = a.code AND a.supplier_in_stock
LEFT JOIN product_export p ON u.code = p.code
