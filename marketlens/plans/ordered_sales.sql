-- Staged ordered sales: baselines recovered from reported percent changes.
WITH d AS (SELECT DISTINCT * FROM ordered_report WHERE start_date IS NOT NULL),
p AS (
  SELECT asin, start_date,
         CASE WHEN ordered_revenue IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_revenue, '[€%,]', '', 'g') AS DOUBLE) END AS rev,
         CAST(TRUNC(CASE WHEN ordered_units IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_units, '[€%,]', '', 'g') AS DOUBLE) END) AS INTEGER) AS units,
         CASE WHEN ordered_revenue_last_year IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_revenue_last_year, '[€%,]', '', 'g') AS DOUBLE) END AS rev_ly_p,
         CASE WHEN ordered_units_last_year IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_units_last_year, '[€%,]', '', 'g') AS DOUBLE) END AS units_ly_p,
         CASE WHEN ordered_revenue_prior_period IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_revenue_prior_period, '[€%,]', '', 'g') AS DOUBLE) END AS rev_pp_p,
         CASE WHEN ordered_units_prior_period IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_units_prior_period, '[€%,]', '', 'g') AS DOUBLE) END AS units_pp_p,
         (month(start_date) > 6 OR (month(start_date) = 6 AND day(start_date) > 28)) AS late
  FROM d),
b AS (
  SELECT *,
         CASE WHEN late THEN 0.0 ELSE abs(rev) * 100 / NULLIF(rev_ly_p + 100, 0) END AS rev_ly,
         CASE WHEN late THEN 0 ELSE CAST(TRUNC(abs(units * 100.0 / NULLIF(round(units_ly_p + 100), 0))) AS INTEGER) END AS units_ly,
         abs(rev) * 100 / NULLIF(rev_pp_p + 100, 0) AS rev_pp,
         abs(units) * 100.0 / NULLIF(round(units_pp_p + 100), 0) AS units_pp
  FROM p)
SELECT asin, start_date, CAST(year(start_date) AS INTEGER) AS year, CAST(month(start_date) AS INTEGER) AS month,
       CAST(day(start_date) AS INTEGER) AS day, rev AS ordered_revenue, units AS ordered_units,
       rev_ly AS ordered_revenue_last_year, units_ly AS ordered_units_last_year,
       rev_pp AS ordered_revenue_prior_period, units_pp AS ordered_units_prior_period,
       rev - rev_ly AS ordered_revenue_inc_last_year, CAST(units - units_ly AS INTEGER) AS ordered_units_inc_last_year,
       rev - rev_pp AS ordered_revenue_inc_prior_period, units - units_pp AS ordered_units_inc_prior_period
FROM b
