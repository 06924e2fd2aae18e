-- The priced catalog at as_of, every money column rounded half-even to cents.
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
SELECT code, brand, product_name,
       round_even(rrp * 100, 0) / 100 AS retail_nzd_incl,
       round_even(spn * 100, 0) / 100 AS special_price_now,
       round_even(cur * 100, 0) / 100 AS current_price,
       round_even(rc * 100, 0) / 100 AS replacement_cost,
       round_even((1 - rc / (nullif(rrp, 0) / 1.15)) * 100, 0) / 100 AS rrp_margin,
       round_even((1 - rc / (nullif(spn, 0) / 1.15)) * 100, 0) / 100 AS special_margin,
       round_even((1 - rc / (nullif(cur, 0) / 1.15)) * 100, 0) / 100 AS current_margin,
       round_even(sv * 100, 0) / 100 AS stock_value,
       ends_in, special_current, scan_current
FROM priced
