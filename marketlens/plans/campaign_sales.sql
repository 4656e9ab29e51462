-- Paid rows per ad row and one organic remainder per advertised listing-day.
WITH d AS (SELECT campaign_name, start_date FROM campaign_summary WHERE start_date_campaign IS NOT NULL AND start_date IS NOT NULL
             AND NOT (start_date BETWEEN DATE '2018-01-01' AND DATE '2018-07-31')),
ads AS (SELECT p.asin, p.start_date, p.campaign_name, p.enabled AS status, p.marketing_campaign_revenue AS revenue
        FROM campaign_products p JOIN d ON p.campaign_name = d.campaign_name AND p.start_date = d.start_date
        WHERE p.asin IS NOT NULL),
s AS (SELECT asin, start_date,
             SUM(CASE WHEN ordered_revenue IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_revenue, '[€%,]', '', 'g') AS DOUBLE) END) AS rev,
             SUM(CASE WHEN ordered_units IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_units, '[€%,]', '', 'g') AS DOUBLE) END) AS units
      FROM (SELECT DISTINCT * FROM ordered_report WHERE start_date IS NOT NULL) GROUP BY asin, start_date),
paid AS (SELECT a.*, s.rev AS s_rev, s.units AS s_units,
                round(a.revenue / NULLIF(s.rev / NULLIF(s.units, 0), 0)) AS units
         FROM ads a LEFT JOIN s ON a.asin = s.asin AND a.start_date = s.start_date)
SELECT asin, start_date, campaign_name, status, revenue, units, CAST(NULL AS BIGINT) AS number_of_campaigns FROM paid
UNION ALL
SELECT asin, start_date, 'Without Campaign', 'UNDETERMINED', MAX(s_rev) - SUM(revenue), MAX(s_units) - SUM(units),
       CAST(COUNT(*) AS BIGINT)
FROM paid GROUP BY asin, start_date
