-- Out-of-stock days per listing and month.
WITH s AS (
  SELECT asin, start_date,
         SUM(CASE WHEN ordered_units IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_units, '[€%,]', '', 'g') AS DOUBLE) END) AS ordered_units
  FROM (SELECT DISTINCT * FROM ordered_report WHERE start_date IS NOT NULL) GROUP BY asin, start_date),
k AS (SELECT asin, start_date,
             MAX(CASE WHEN available_inventory IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(available_inventory, '[€%,]', '', 'g') AS DOUBLE) END) AS inv
      FROM forecast_ordered WHERE start_date IS NOT NULL GROUP BY asin, start_date),
j AS (SELECT s.asin, s.start_date, s.ordered_units, k.inv FROM s JOIN k ON s.asin = k.asin AND s.start_date = k.start_date WHERE k.inv IS NOT NULL)
SELECT asin, CAST(year(start_date) AS INTEGER) AS year, CAST(month(start_date) AS INTEGER) AS month,
       CAST(COUNT(*) AS BIGINT) AS stock_days, CAST(COUNT(CASE WHEN inv = 0 THEN 1 END) AS BIGINT) AS zero_stock_days,
       COALESCE(SUM(CASE WHEN inv = 0 THEN ordered_units END), 0.0) AS units_on_zero_stock
FROM j GROUP BY 1, 2, 3
