-- First week of 2018 with reported last-year activity, per listing.
WITH r AS (SELECT DISTINCT * FROM ordered_report WHERE start_date IS NOT NULL AND year(start_date) = 2018),
w AS (SELECT asin, weekofyear(start_date) AS week,
             SUM(CASE WHEN ordered_units_last_year IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_units_last_year, '[€%,]', '', 'g') AS DOUBLE) END) AS s
      FROM r GROUP BY asin, weekofyear(start_date)),
f AS (SELECT asin, COALESCE(MIN(CASE WHEN s IS NOT NULL AND s <> 0 THEN week END), 55) AS start_week FROM w GROUP BY asin),
days AS (SELECT DISTINCT asin, start_date FROM r)
SELECT f.asin, CAST(f.start_week AS INTEGER) AS start_week,
       CAST(COUNT(CASE WHEN weekofyear(days.start_date) < f.start_week THEN 1 END) AS BIGINT) AS masked_days
FROM f JOIN days ON f.asin = days.asin GROUP BY f.asin, f.start_week
