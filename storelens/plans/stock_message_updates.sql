-- Products whose web stock message must change.
WITH feeds AS (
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
)
SELECT DISTINCT code, supplier, old_message, new_message FROM supplier_stock WHERE coalesce(old_message, '') <> new_message
