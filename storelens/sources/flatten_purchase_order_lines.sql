-- One row per line of every saved purchase order, with its 1-based position.
WITH exploded AS (
    SELECT id AS po_id, reference, status, stage, estimatedArrivalDate AS po_eta,
           fullyReceivedDate AS fully_received_date,
           unnest(lineItems) AS l, unnest(generate_series(1, len(lineItems))) AS line_no
    FROM api_purchase_orders
)
SELECT po_id, CAST(line_no AS INTEGER) AS line_no, reference, status, stage, po_eta, fully_received_date,
       l.code AS code, l.name AS name, l.qty AS qty
FROM exploded
