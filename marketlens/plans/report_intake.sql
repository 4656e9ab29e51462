-- Rows read, quarantined, dropped as repeats and written per daily report.
WITH o AS (SELECT * FROM ordered_report), s AS (SELECT * FROM shipped_report), f AS (SELECT * FROM forecast_ordered),
c AS (
  SELECT 'ordered_report' AS table_name, (SELECT COUNT(*) FROM o) AS rows_read,
         (SELECT COUNT(*) FROM o WHERE start_date IS NULL OR COALESCE(length(trim(asin)) <> 10, TRUE)) AS rows_quarantined,
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM o WHERE start_date IS NOT NULL AND length(trim(asin)) = 10)) AS rows_written
  UNION ALL
  SELECT 'shipped_report', (SELECT COUNT(*) FROM s),
         (SELECT COUNT(*) FROM s WHERE start_date IS NULL OR COALESCE(length(trim(asin)) <> 10, TRUE)),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM s WHERE start_date IS NOT NULL AND length(trim(asin)) = 10))
  UNION ALL
  SELECT 'forecast_ordered', (SELECT COUNT(*) FROM f),
         (SELECT COUNT(*) FROM f WHERE start_date IS NULL OR COALESCE(length(trim(asin)) <> 10, TRUE)),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM f WHERE start_date IS NOT NULL AND length(trim(asin)) = 10)))
SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read, CAST(rows_quarantined AS BIGINT) AS rows_quarantined,
       CAST(rows_read - rows_quarantined - rows_written AS BIGINT) AS repeats_dropped, CAST(rows_written AS BIGINT) AS rows_written
FROM c
