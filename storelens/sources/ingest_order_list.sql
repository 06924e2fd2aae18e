-- Order headers with typed status, paid percentage and dispatch time.
WITH typed AS (
    SELECT ref, lower(trim(translate(regexp_replace(cin7_status, '<[^>]*>', '', 'g'), '/' || chr(9), ''))) AS status,
           created, stage, total_incl, invoice,
           coalesce(TRY_CAST(nullif(regexp_extract(paid, 'PAID:\s*([0-9]+(\.[0-9]+)?)%', 1), '') AS DOUBLE), 0) AS paid_percent,
           company, customer, try_strptime(dispatched, '%d/%m/%Y %H:%M') AS dispatched_at, internal_comments
    FROM order_list
)
SELECT * FROM typed WHERE ref IS NOT NULL AND trim(ref) <> ''
