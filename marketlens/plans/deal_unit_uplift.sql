-- Mean daily units on deal-start days against other days, per listing.
WITH de AS (SELECT DISTINCT asin, title, 'LIGHTNING_DEAL' AS data_type, "timestamp", data_value, year, month, day
           FROM price_observations WHERE data_type IN ('LIGHTING_DEAL', 'LIGHTNING_DEAL')),
dl AS (SELECT *, CAST(floor(epoch_us(lead("timestamp") OVER (PARTITION BY asin ORDER BY "timestamp", data_value, title, year, month, day)) / 1e6
                          - epoch_us("timestamp") / 1e6) AS BIGINT) AS s FROM de),
deals AS (SELECT asin, title, "timestamp", data_value, s AS duration_seconds,
       CAST(floor(s / 3600) AS BIGINT) || ':' || CAST(floor((s - 3600 * floor(s / 3600)) / 60) AS BIGINT) || ':' ||
            CAST(s - 3600 * floor(s / 3600) - 60 * floor((s - 3600 * floor(s / 3600)) / 60) AS BIGINT) AS duration
       FROM dl WHERE data_value IS NOT NULL AND data_value <> -1),
dd AS (SELECT DISTINCT asin, CAST(timezone('UTC', "timestamp") AS DATE) AS start_date FROM deals),
u AS (SELECT asin, start_date, SUM(CASE WHEN ordered_units IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_units, '[€%,]', '', 'g') AS DOUBLE) END) AS u
      FROM (SELECT DISTINCT * FROM ordered_report WHERE start_date BETWEEN DATE '2018-01-01' AND DATE '2019-12-31')
      GROUP BY asin, start_date HAVING SUM(CASE WHEN ordered_units IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_units, '[€%,]', '', 'g') AS DOUBLE) END) IS NOT NULL),
f AS (SELECT u.*, dd.asin IS NOT NULL AS deal FROM u LEFT JOIN dd ON u.asin = dd.asin AND u.start_date = dd.start_date),
g AS (SELECT asin, CAST(COUNT(CASE WHEN deal THEN 1 END) AS BIGINT) AS deal_days, AVG(CASE WHEN deal THEN u END) AS deal_day_units,
             AVG(CASE WHEN NOT deal THEN u END) AS other_day_units FROM f GROUP BY asin)
SELECT *, CASE WHEN other_day_units <> 0 THEN deal_day_units / other_day_units - 1 END AS uplift FROM g WHERE deal_days > 0
