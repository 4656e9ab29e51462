-- Staged shipped sales: one row per listing-day with summed measures and catalog attributes.
WITH p AS (
  SELECT asin, start_date,
    CASE WHEN shipped_revenue IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(shipped_revenue, '[€%,]', '', 'g') AS DOUBLE) END AS shipped_revenue,
    CAST(TRUNC(CASE WHEN shipped_units IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(shipped_units, '[€%,]', '', 'g') AS DOUBLE) END) AS BIGINT) AS shipped_units,
    CAST(TRUNC(CASE WHEN ordered_units IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_units, '[€%,]', '', 'g') AS DOUBLE) END) AS BIGINT) AS ordered_units,
    CAST(TRUNC(CASE WHEN customer_returns IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(customer_returns, '[€%,]', '', 'g') AS DOUBLE) END) AS BIGINT) AS customer_returns,
    CAST(TRUNC(CASE WHEN free_replacements IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(free_replacements, '[€%,]', '', 'g') AS DOUBLE) END) AS BIGINT) AS free_replacements,
    CASE WHEN shipped_revenue_last_year IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(shipped_revenue_last_year, '[€%,]', '', 'g') AS DOUBLE) END AS rev_ly_p,
    CASE WHEN shipped_units_last_year IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(shipped_units_last_year, '[€%,]', '', 'g') AS DOUBLE) END AS units_ly_p,
    CASE WHEN shipped_revenue_priod_period IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(shipped_revenue_priod_period, '[€%,]', '', 'g') AS DOUBLE) END AS rev_pp_p,
    CASE WHEN shipped_units_priod_period IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(shipped_units_priod_period, '[€%,]', '', 'g') AS DOUBLE) END AS units_pp_p
  FROM shipped_report WHERE start_date IS NOT NULL),
s AS (
  SELECT asin, start_date, SUM(shipped_revenue) AS v_rev, CAST(SUM(shipped_units) AS BIGINT) AS v_units,
         CAST(SUM(ordered_units) AS BIGINT) AS ordered_units, CAST(SUM(customer_returns) AS BIGINT) AS customer_returns,
         CAST(SUM(free_replacements) AS BIGINT) AS free_replacements, SUM(rev_ly_p) AS rev_ly_p, SUM(units_ly_p) AS units_ly_p,
         SUM(rev_pp_p) AS rev_pp_p, SUM(units_pp_p) AS units_pp_p,
         (month(start_date) > 6 OR (month(start_date) = 6 AND day(start_date) > 28)) AS late
  FROM p GROUP BY asin, start_date),
b AS (
  SELECT *,
    CASE WHEN late THEN 0.0 ELSE round(v_rev * 100 / NULLIF(rev_ly_p + 100, 0)) END AS rev_ly,
    CASE WHEN late THEN 0.0 ELSE round(v_units * 100.0 / NULLIF(round(units_ly_p + 100), 0)) END AS units_ly,
    round(v_rev * 100 / NULLIF(rev_pp_p + 100, 0)) AS rev_pp,
    round(v_units * 100.0 / NULLIF(round(units_pp_p + 100), 0)) AS units_pp
  FROM s),
c AS (
  SELECT asin, ean, parent_asin, product_title,
         row_number() OVER (PARTITION BY asin ORDER BY ean DESC NULLS LAST, product_title DESC NULLS LAST, parent_asin DESC NULLS LAST) AS rn
  FROM product_catalog)
SELECT b.asin, b.start_date, CAST(year(b.start_date) AS INTEGER) AS year, CAST(month(b.start_date) AS INTEGER) AS month,
       CAST(day(b.start_date) AS INTEGER) AS day, c.ean, c.parent_asin, c.product_title,
       v_rev AS shipped_revenue, v_units AS shipped_units, ordered_units, customer_returns, free_replacements,
       rev_ly AS shipped_revenue_last_year, units_ly AS shipped_units_last_year,
       rev_pp AS shipped_revenue_prior_period, units_pp AS shipped_units_prior_period,
       v_rev - rev_ly AS shipped_revenue_inc_last_year, v_units - units_ly AS shipped_units_inc_last_year
FROM b LEFT JOIN c ON b.asin = c.asin AND c.rn = 1
