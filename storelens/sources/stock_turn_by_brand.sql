-- Target months of stock per cleaned brand key of the stock-turn sheet.
SELECT nullif(lower(translate(key, chr(65279) || chr(13) || ' -()/$', '')), '') AS brand_key,
       min(TRY_CAST(value AS INTEGER)) AS stock_turn
FROM ref_lookups WHERE lookup = 'stock_turn' GROUP BY 1
