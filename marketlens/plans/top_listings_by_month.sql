-- The ten best-selling listings of each month by ordered revenue.
WITH m AS (
  SELECT asin, CAST(year(start_date) AS INTEGER) AS year, CAST(month(start_date) AS INTEGER) AS month,
         SUM(CASE WHEN ordered_revenue IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_revenue, '[€%,]', '', 'g') AS DOUBLE) END) AS ordered_revenue
  FROM (SELECT DISTINCT * FROM ordered_report WHERE start_date IS NOT NULL) GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY ordered_revenue DESC, asin ASC) AS rank
      FROM m WHERE ordered_revenue IS NOT NULL)
SELECT year, month, CAST(rank AS INTEGER) AS rank, asin, ordered_revenue FROM r WHERE rank <= 10
