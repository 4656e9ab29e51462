-- Yearly returns and free replacements per listing and catalog title.
WITH p AS (
  SELECT asin, start_date,
    CAST(TRUNC(CASE WHEN customer_returns IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(customer_returns, '[€%,]', '', 'g') AS DOUBLE) END) AS BIGINT) AS r,
    CAST(TRUNC(CASE WHEN free_replacements IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(free_replacements, '[€%,]', '', 'g') AS DOUBLE) END) AS BIGINT) AS f
  FROM shipped_report WHERE start_date IS NOT NULL),
s AS (SELECT asin, start_date, SUM(r) AS r, SUM(f) AS f FROM p GROUP BY 1, 2),
c AS (SELECT asin, product_title, row_number() OVER (PARTITION BY asin ORDER BY ean DESC NULLS LAST, product_title DESC NULLS LAST, parent_asin DESC NULLS LAST) AS rn FROM product_catalog)
SELECT s.asin, c.product_title, CAST(year(s.start_date) AS INTEGER) AS year,
       CAST(SUM(s.r) AS BIGINT) AS customer_returns, CAST(SUM(s.f) AS BIGINT) AS free_replacements
FROM s LEFT JOIN c ON s.asin = c.asin AND c.rn = 1 GROUP BY 1, 2, 3
