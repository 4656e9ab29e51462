-- Ordered and shipped feeds merged per listing-day.
WITH o AS (
  SELECT asin, start_date, MAX(product_title) AS title,
         SUM(CASE WHEN ordered_revenue IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_revenue, '[€%,]', '', 'g') AS DOUBLE) END) AS ordered_revenue,
         SUM(CASE WHEN ordered_units IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_units, '[€%,]', '', 'g') AS DOUBLE) END) AS ordered_units
  FROM (SELECT DISTINCT * FROM ordered_report WHERE start_date IS NOT NULL) GROUP BY asin, start_date),
s AS (
  SELECT asin, start_date, MAX(product_title) AS title,
         SUM(CASE WHEN shipped_revenue IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(shipped_revenue, '[€%,]', '', 'g') AS DOUBLE) END) AS shipped_revenue,
         SUM(CASE WHEN shipped_units IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(shipped_units, '[€%,]', '', 'g') AS DOUBLE) END) AS shipped_units
  FROM shipped_report WHERE start_date IS NOT NULL GROUP BY asin, start_date)
SELECT COALESCE(o.asin, s.asin) AS asin, COALESCE(o.start_date, s.start_date) AS start_date,
       COALESCE(o.title, s.title) AS product_title, o.ordered_revenue, o.ordered_units, s.shipped_revenue, s.shipped_units,
       CASE WHEN o.asin IS NULL THEN 0 ELSE 1 END AS in_ordered, CASE WHEN s.asin IS NULL THEN 0 ELSE 1 END AS in_shipped
FROM o FULL OUTER JOIN s ON o.asin = s.asin AND o.start_date = s.start_date
