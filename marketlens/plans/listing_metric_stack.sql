-- Listing-day sales, stock and returns as tagged long rows.
WITH s AS (SELECT asin, start_date, SUM(CASE WHEN ordered_units IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_units, '[€%,]', '', 'g') AS DOUBLE) END) AS ordered_units, SUM(CASE WHEN ordered_revenue IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_revenue, '[€%,]', '', 'g') AS DOUBLE) END) AS ordered_revenue
           FROM (SELECT DISTINCT * FROM ordered_report WHERE start_date IS NOT NULL) GROUP BY asin, start_date),
k AS (SELECT asin, start_date, MAX(CASE WHEN available_inventory IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(available_inventory, '[€%,]', '', 'g') AS DOUBLE) END) AS inv FROM forecast_ordered WHERE start_date IS NOT NULL GROUP BY 1, 2),
i AS (SELECT s.*, k.inv FROM s LEFT JOIN k ON s.asin = k.asin AND s.start_date = k.start_date),
r AS (SELECT asin, start_date, SUM(CAST(TRUNC(CASE WHEN customer_returns IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(customer_returns, '[€%,]', '', 'g') AS DOUBLE) END) AS BIGINT)) AS cr,
             SUM(CAST(TRUNC(CASE WHEN free_replacements IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(free_replacements, '[€%,]', '', 'g') AS DOUBLE) END) AS BIGINT)) AS fr FROM shipped_report WHERE start_date IS NOT NULL GROUP BY 1, 2)
SELECT asin, start_date, 'ORDERED_REVENUE' AS data_type, ordered_revenue AS data_value, ordered_units AS units FROM i
UNION ALL SELECT asin, start_date, 'AVAILABLE INVENTORY', inv, CAST(NULL AS DOUBLE) FROM i
UNION ALL SELECT asin, start_date, 'CUSTOMER RETURN', CAST(cr AS DOUBLE), CAST(NULL AS DOUBLE) FROM r
UNION ALL SELECT asin, start_date, 'FREE REPLACEMENTS', CAST(fr AS DOUBLE), CAST(NULL AS DOUBLE) FROM r
