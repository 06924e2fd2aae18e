-- Open POs with a cleaned reference key.
WITH open_pos AS (
    SELECT id AS po_id, reference AS po_reference,
           nullif(lower(translate(reference, chr(13) || chr(10) || chr(9) || ' -()/$', '')), '') AS po_key,
           stage AS po_stage, estimatedArrivalDate AS po_eta
    FROM api_purchase_orders
    WHERE status = 'APPROVED' AND fullyReceivedDate IS NULL)
SELECT po_id, po_reference AS reference, po_key, po_stage AS stage, po_eta FROM open_pos
