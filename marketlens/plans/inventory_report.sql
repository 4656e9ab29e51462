-- Ordered sales beside stock on hand and the forecast table's month-end flag.
WITH s AS (
  SELECT asin, start_date,
         SUM(CASE WHEN ordered_units IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_units, '[€%,]', '', 'g') AS DOUBLE) END) AS ordered_units,
         SUM(CASE WHEN ordered_revenue IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_revenue, '[€%,]', '', 'g') AS DOUBLE) END) AS ordered_revenue
  FROM (SELECT DISTINCT * FROM ordered_report WHERE start_date IS NOT NULL) GROUP BY asin, start_date),
k AS (SELECT asin, start_date,
             MAX(CASE WHEN available_inventory IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(available_inventory, '[€%,]', '', 'g') AS DOUBLE) END) AS available_inventory
      FROM forecast_ordered WHERE start_date IS NOT NULL GROUP BY asin, start_date),
e AS (SELECT year(start_date) AS y, month(start_date) AS m, MAX(start_date) AS month_end FROM forecast_ordered WHERE start_date IS NOT NULL GROUP BY 1, 2)
SELECT s.asin, s.start_date, s.ordered_units, s.ordered_revenue, k.available_inventory,
       CASE WHEN s.start_date = e.month_end THEN 1 END AS last_day_inventory
FROM s LEFT JOIN k ON s.asin = k.asin AND s.start_date = k.start_date
LEFT JOIN e ON year(s.start_date) = e.y AND month(s.start_date) = e.m
