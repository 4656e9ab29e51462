-- Gap-free daily price series with the last known value carried forward.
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
          FROM dall)
SELECT asin, data_type, title, ts_utc AS "timestamp", data_value, CAST(year(ts_utc) AS INTEGER) AS year,
       CAST(month(ts_utc) AS INTEGER) AS month, CAST(day(ts_utc) AS INTEGER) AS day FROM dense
