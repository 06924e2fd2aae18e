-- Held stock on undispatched orders by fulfilling branch.
WITH latest AS (
    SELECT * FROM api_sales_orders
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_no DESC) = 1
), exploded AS (
    SELECT *, unnest(lineItems) AS l FROM latest WHERE dispatchedDate IS NULL
), held AS (
    SELECT l.id AS line_id,
           CASE WHEN distributionBranchId IS NULL OR distributionBranchId = 0 THEN branchId ELSE distributionBranchId END AS branch_id,
           reference, firstName AS first_name, lastName AS last_name, company, l.code AS code, l.name AS name,
           l.holdingQty AS holding_qty, l.lineComments AS line_comments
    FROM exploded WHERE l.holdingQty > 0
)
SELECT line_id, branch_id, b.value AS branch_name, reference, first_name, last_name, company, code, name,
       holding_qty, line_comments
FROM held LEFT JOIN (SELECT DISTINCT key, value FROM ref_lookups WHERE lookup = 'branch') b ON CAST(held.branch_id AS VARCHAR) = b.key
