-- Pre-history rows estimated from the following year's last-year values.
WITH r AS (SELECT DISTINCT * FROM ordered_report WHERE start_date >= DATE '2018-01-01' AND start_date < DATE '2018-06-29'
                AND NOT (month(start_date) = 2 AND day(start_date) = 29)),
e AS (SELECT DISTINCT asin, CAST(start_date - INTERVAL 1 YEAR AS DATE) AS start_date,
             abs(CASE WHEN ordered_revenue IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_revenue, '[€%,]', '', 'g') AS DOUBLE) END) * 100 / NULLIF(CASE WHEN ordered_revenue_last_year IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_revenue_last_year, '[€%,]', '', 'g') AS DOUBLE) END + 100, 0) AS ordered_revenue,
             CAST(TRUNC(abs(CAST(TRUNC(CASE WHEN ordered_units IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_units, '[€%,]', '', 'g') AS DOUBLE) END) AS INTEGER) * 100.0 / NULLIF(round(CASE WHEN ordered_units_last_year IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_units_last_year, '[€%,]', '', 'g') AS DOUBLE) END + 100), 0))) AS INTEGER) AS ordered_units
      FROM r)
SELECT asin, start_date, CAST(year(start_date) AS INTEGER) AS year, CAST(month(start_date) AS INTEGER) AS month,
       CAST(day(start_date) AS INTEGER) AS day, ordered_revenue, ordered_units FROM e
