-- Lines of approved orders in stage 'BO - Pending Action'; an order without lines gives one empty row.
WITH latest AS (
    SELECT * FROM api_sales_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_no DESC) = 1
), exploded AS (
    SELECT *, unnest(CASE WHEN lineItems IS NULL OR len(lineItems) = 0 THEN [NULL] ELSE lineItems END) AS l
    FROM latest WHERE status = 'APPROVED' AND stage = 'BO - Pending Action'
)
SELECT id AS order_id, l.id AS line_id, reference, firstName AS first_name, lastName AS last_name, company,
       estimatedDeliveryDate AS so_eta, l.code AS code, l.name AS name, l.qty AS qty,
       CASE WHEN l IS NOT NULL
            THEN coalesce(l.qty, 0) - coalesce(l.qtyShipped, 0) - coalesce(l.holdingQty, 0) END AS bo_qty,
       l.lineComments AS line_comments
FROM exploded
