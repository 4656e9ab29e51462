-- Dense series and deal rows of 2018 on, with calendar parts.
WITH dp AS (SELECT asin, data_type, title, year, month, day, MAX("timestamp") AS "timestamp", MAX(data_value) AS data_value
  FROM (SELECT * REPLACE (CASE WHEN data_type = 'LIGHTING_DEAL' THEN 'LIGHTNING_DEAL' ELSE data_type END AS data_type) FROM price_observations)
  WHERE data_type <> 'LIGHTNING_DEAL' GROUP BY asin, data_type, title, year, month, day),
dn AS (SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS d1,
              lead(CAST(timezone('UTC', "timestamp") AS DATE)) OVER (PARTITION BY asin, data_type ORDER BY "timestamp", title) AS d2 FROM dp),
dadd AS (SELECT asin, data_type, title, CAST(unnest(generate_series(CAST(d1 + 1 AS TIMESTAMP), CAST(d2 - 1 AS TIMESTAMP), INTERVAL 1 DAY)) AS TIMESTAMP) AS ts_utc,
                CAST(NULL AS DOUBLE) AS data_value FROM dn WHERE d2 - d1 > 1),
dall AS (SELECT asin, data_type, title, CAST(timezone('UTC', "timestamp") AS TIMESTAMP) AS ts_utc, data_value FROM dp UNION ALL SELECT * FROM dadd),
dense AS (SELECT asin, data_type, title, ts_utc,
                 last_value(data_value IGNORE NULLS) OVER (PARTITION BY asin, data_type ORDER BY ts_utc, title ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS data_value
          FROM dall),
de AS (SELECT DISTINCT asin, title, 'LIGHTNING_DEAL' AS data_type, "timestamp", data_value, year, month, day
           FROM price_observations WHERE data_type IN ('LIGHTING_DEAL', 'LIGHTNING_DEAL')),
dl AS (SELECT *, CAST(floor(epoch_us(lead("timestamp") OVER (PARTITION BY asin ORDER BY "timestamp", data_value, title, year, month, day)) / 1e6
                          - epoch_us("timestamp") / 1e6) AS BIGINT) AS s FROM de),
deals AS (SELECT asin, title, "timestamp", data_value, s AS duration_seconds,
       CAST(floor(s / 3600) AS BIGINT) || ':' || CAST(floor((s - 3600 * floor(s / 3600)) / 60) AS BIGINT) || ':' ||
            CAST(s - 3600 * floor(s / 3600) - 60 * floor((s - 3600 * floor(s / 3600)) / 60) AS BIGINT) AS duration
       FROM dl WHERE data_value IS NOT NULL AND data_value <> -1),
allrows AS (SELECT asin, data_type, title, ts_utc, data_value, CAST(NULL AS BIGINT) AS duration_seconds, CAST(NULL AS VARCHAR) AS duration FROM dense
           UNION ALL SELECT asin, 'LIGHTNING_DEAL', title, CAST(timezone('UTC', "timestamp") AS TIMESTAMP), data_value, duration_seconds, duration FROM deals)
SELECT asin, data_type, title, ts_utc AS "timestamp", data_value, CAST(year(ts_utc) AS INTEGER) AS year,
       CAST(month(ts_utc) AS INTEGER) AS month, CAST(day(ts_utc) AS INTEGER) AS day, CAST(weekofyear(ts_utc) AS INTEGER) AS week,
       duration_seconds, duration
FROM allrows WHERE year(ts_utc) >= 2018
