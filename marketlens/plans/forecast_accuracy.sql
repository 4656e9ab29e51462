-- Week-one demand forecasts against the units ordered in the next seven days.
WITH s AS (SELECT DISTINCT asin, start_date, CASE WHEN week_01_mean_forecast IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(week_01_mean_forecast, '[€%,]', '', 'g') AS DOUBLE) END AS forecast_mean, CASE WHEN week_01_p90_forecast IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(week_01_p90_forecast, '[€%,]', '', 'g') AS DOUBLE) END AS forecast_p90
           FROM forecast_ordered WHERE start_date IS NOT NULL),
s2 AS (SELECT * FROM s WHERE forecast_mean IS NOT NULL
         AND start_date + 7 <= (SELECT MAX(start_date) FROM ordered_report WHERE start_date IS NOT NULL)),
u AS (SELECT asin, start_date, SUM(CASE WHEN ordered_units IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_units, '[€%,]', '', 'g') AS DOUBLE) END) AS units
      FROM (SELECT DISTINCT * FROM ordered_report WHERE start_date IS NOT NULL) GROUP BY asin, start_date),
a AS (SELECT s2.asin, s2.start_date, s2.forecast_mean, s2.forecast_p90, COALESCE(SUM(u.units), 0.0) AS actual_units
      FROM s2 LEFT JOIN u ON s2.asin = u.asin AND u.start_date BETWEEN s2.start_date + 1 AND s2.start_date + 7
      GROUP BY 1, 2, 3, 4)
SELECT asin, start_date, forecast_mean, forecast_p90, actual_units, abs(forecast_mean - actual_units) AS abs_error,
       CASE WHEN forecast_p90 IS NULL THEN NULL WHEN actual_units <= forecast_p90 THEN 1 ELSE 0 END AS within_p90
FROM a
