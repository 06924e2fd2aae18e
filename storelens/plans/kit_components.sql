-- Kit components priced from the catalog and scaled by quantity.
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
), pc AS (
    SELECT code, round_even(rrp * 100, 0) / 100 AS rrp, round_even(cur * 100, 0) / 100 AS cur,
           round_even(rc * 100, 0) / 100 AS rc, round_even(spn * 100, 0) / 100 AS spn,
           ends_in, special_current, name_promo, description_promo
    FROM priced
), kit_lines AS (
    SELECT product.id AS kit_id, product.code AS kit_code, product.name AS kit_name, unnest(product.components) AS c
    FROM api_boms
), kc AS (
    SELECT l.c.id AS component_id, l.kit_code, l.kit_name, l.c.code AS component_code, l.c.qty AS qty,
           comp.code IS NOT NULL AS active,
           comp.rc * l.c.qty AS comp_cost, comp.rrp * l.c.qty AS comp_rrp, comp.cur * l.c.qty AS comp_price,
           CASE WHEN comp.code IS NULL THEN NULL
                WHEN greatest(coalesce(comp.ends_in, 0), 0) = 0 THEN 1500
                ELSE greatest(coalesce(comp.ends_in, 0), 0) END AS comp_ends_in,
           coalesce(comp.special_current, false) AS comp_on_special,
           comp.name_promo AS comp_name_promo, comp.description_promo AS comp_description_promo,
           k.rrp AS kit_rrp, k.special_current AS kit_on_special, k.spn AS kit_special_price_now
    FROM kit_lines l JOIN pc k ON l.kit_code = k.code LEFT JOIN pc comp ON l.c.code = comp.code
)
SELECT * FROM kc
