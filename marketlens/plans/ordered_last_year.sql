-- Ordered sales beside the same listing's actuals one year earlier.
WITH d AS (
  SELECT asin, start_date,
         SUM(CASE WHEN ordered_revenue IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_revenue, '[€%,]', '', 'g') AS DOUBLE) END) AS ordered_revenue,
         SUM(CASE WHEN ordered_units IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_units, '[€%,]', '', 'g') AS DOUBLE) END) AS ordered_units
  FROM (SELECT DISTINCT * FROM ordered_report WHERE start_date IS NOT NULL) GROUP BY asin, start_date)
SELECT a.asin, a.start_date, a.ordered_revenue, a.ordered_units,
       b.ordered_revenue AS revenue_year_earlier, b.ordered_units AS units_year_earlier
FROM d a LEFT JOIN d b
  ON a.asin = b.asin AND b.start_date >= DATE '2017-06-29'
 AND year(b.start_date) = year(a.start_date) - 1 AND month(b.start_date) = month(a.start_date)
 AND day(b.start_date) = day(a.start_date)
