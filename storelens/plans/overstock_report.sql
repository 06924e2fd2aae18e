-- Stock above the brand's stock turn, quantity to clear and clearance tiers.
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
), velocity AS (
    SELECT item_code, a AS sales_30, a + b AS sales_90, a + b + c AS sales_180,
           0.5 * a + 0.3 * b + 0.2 * c AS weighted_avg, (a + b + c) / 6.0 AS simple_avg,
           CAST(last_age AS INTEGER) AS days_since_last_sale
    FROM (
        SELECT item_code,
               sum(CASE WHEN age <= 30 THEN item_qty ELSE 0 END) AS a,
               sum(CASE WHEN age > 30 AND age <= 90 THEN item_qty ELSE 0 END) AS b,
               sum(CASE WHEN age > 90 THEN item_qty ELSE 0 END) AS c,
               min(age) AS last_age
        FROM (SELECT item_code, item_qty,
                     floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(created_date)) / 86400000000.0) AS age
              FROM sales_lines WHERE item_code IS NOT NULL)
        WHERE age <= 180 GROUP BY item_code)
), purchases AS (
    SELECT item_code,
           sum(CASE WHEN age <= 30 THEN item_qty ELSE 0 END) AS po_30,
           sum(CASE WHEN age <= 90 THEN item_qty ELSE 0 END) AS po_90,
           sum(CASE WHEN age <= 180 THEN item_qty ELSE 0 END) AS po_180,
           CAST(min(CASE WHEN item_qty_moved IS NOT NULL AND item_qty_moved <> 0 THEN age END) AS INTEGER) AS days_since_last_moved_po
    FROM (SELECT item_code, item_qty, item_qty_moved,
                 floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(created_date)) / 86400000000.0) AS age
          FROM purchase_lines WHERE item_code IS NOT NULL)
    GROUP BY item_code
), turns AS (
    SELECT nullif(lower(translate(key, chr(65279) || chr(13) || ' -()/$', '')), '') AS brand_key,
           min(TRY_CAST(value AS INTEGER)) AS stock_turn
    FROM ref_lookups WHERE lookup = 'stock_turn' GROUP BY 1
), cover AS (
    SELECT p.code, p.product_name, p.brand, p.stock_avail, p.soh, p.special_days,
           coalesce(v.weighted_avg, 0) AS weighted_avg, coalesce(v.simple_avg, 0) AS simple_avg,
           p.stock_avail / nullif(coalesce(v.weighted_avg, 0), 0) AS cover_w,
           p.stock_avail / nullif(coalesce(v.simple_avg, 0), 0) AS cover_s,
           round_even(p.sv * 100, 0) / 100 AS stock_value, v.days_since_last_sale,
           u.days_since_last_moved_po AS days_since_last_po
    FROM priced p LEFT JOIN velocity v ON p.code = v.item_code LEFT JOIN purchases u ON p.code = u.item_code
    WHERE NOT regexp_matches(coalesce(p.product_name, ''), 'Demo|demo|DEMO|rental|Rental|RENTAL|RENTL|misc|Misc|MISC|Shipping')
), kept AS (
    SELECT c.code, c.product_name, c.brand, coalesce(c.stock_avail, 0) AS stock_avail, coalesce(c.soh, 0) AS soh,
           coalesce(c.stock_value, 0) AS stock_value,
           coalesce(round_even(c.weighted_avg * 100, 0) / 100, 0) AS weighted_avg,
           coalesce(round_even(c.simple_avg * 100, 0) / 100, 0) AS simple_avg,
           coalesce(round_even(c.cover_w * 100, 0) / 100, 0) AS cover_w,
           coalesce(round_even(c.cover_s * 100, 0) / 100, 0) AS cover_s,
           CAST(coalesce(t.stock_turn, 0) AS INTEGER) AS stock_turn,
           CAST(coalesce(c.days_since_last_sale, 0) AS INTEGER) AS days_since_last_sale,
           CAST(coalesce(c.days_since_last_po, 180) AS INTEGER) AS days_since_last_po
    FROM cover c LEFT JOIN turns t ON nullif(lower(translate(c.brand, chr(65279) || chr(13) || ' -()/$', '')), '') = t.brand_key
    WHERE (c.stock_avail > 0 OR c.special_days = 999) AND c.code IS DISTINCT FROM 'miscitem' AND c.brand IS DISTINCT FROM 'Packaging'
), tiers AS (
    SELECT code,
           round_even((0.66 * (coalesce(retail_nzd_incl, 0) - 1.15 * coalesce(average_landed_cost, 0)) + 1.15 * coalesce(cost_nzd_excl, 0)) * 100, 0) / 100 AS t1,
           round_even((0.33 * (coalesce(retail_nzd_incl, 0) - 1.15 * coalesce(average_landed_cost, 0)) + 1.15 * coalesce(cost_nzd_excl, 0)) * 100, 0) / 100 AS t2,
           round_even(1.15 * coalesce(cost_nzd_excl, 0) * 1.02 * 100, 0) / 100 AS t3
    FROM product_export
)
SELECT k.code, product_name, brand, stock_avail, soh, stock_value, weighted_avg, simple_avg, cover_w, cover_s, stock_turn,
       CASE WHEN round_even((cover_w - stock_turn) * weighted_avg, 0) = 0 AND soh > 0 THEN soh
            ELSE round_even((cover_w - stock_turn) * weighted_avg, 0) END AS to_clear_w,
       CASE WHEN round_even((cover_s - stock_turn) * simple_avg, 0) = 0 AND soh > 0 THEN soh
            ELSE round_even((cover_s - stock_turn) * simple_avg, 0) END AS to_clear_s,
       days_since_last_sale, days_since_last_po, t1, t2, t3
FROM kept k LEFT JOIN tiers t ON k.code = t.code
