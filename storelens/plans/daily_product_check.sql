-- Every product with promotion state and advertised margin, unrounded.
WITH dated AS (
    SELECT *, special_start_date + to_days(special_days) AS special_end
    FROM product_export
), status AS (
    SELECT *,
           CAST(floor((epoch_us(special_end) - epoch_us(TIMESTAMP '2026-07-01 00:00:00')) / 86400000000.0) + 1 AS INTEGER) AS ends_in,
           CAST(floor((epoch_us(scan_end_date1) - epoch_us(TIMESTAMP '2026-07-01 00:00:00')) / 86400000000.0) + 1 AS INTEGER) AS scan_ends_in
    FROM dated
), flags AS (
    SELECT *, coalesce(ends_in > 0, false) AS special_current, coalesce(scan_ends_in > 0, false) AS scan_current,
           coalesce(nullif(rebate_calc, 0), 1.0) AS rebate
    FROM status
), priced AS (
    SELECT *,
           CASE WHEN scan_current THEN coalesce(cost_nzd_excl, 0) * rebate - coalesce(scan_value, 0)
                ELSE coalesce(cost_nzd_excl, 0) * rebate END AS rc,
           coalesce(retail_nzd_incl, 0) AS rrp,
           CASE WHEN special_current THEN coalesce(special_price, 0) ELSE 0 END AS spn,
           CASE WHEN special_current THEN coalesce(special_price, 0) ELSE coalesce(retail_nzd_incl, 0) END AS cur,
           coalesce(cost_nzd_excl, 0) * coalesce(soh, 0) AS sv
    FROM flags
)
SELECT code, product_name, brand,
       CASE WHEN special_current THEN 'Current Special' ELSE 'No Special' END AS special_state, ends_in,
       CASE WHEN scan_current THEN 'Current Scan' ELSE 'No Scan' END AS scan_state,
       rc AS replacement_cost, cur AS current_price,
       1 - rc / (nullif(CASE WHEN special_current THEN special_price ELSE retail_nzd_incl END, 0) / 1.15) AS advertised_margin,
       soh, stock_avail, incoming_stock, custom_badge, stock_status_custom, name_promo
FROM priced
