-- Daily price values per listing, metric, title and load day.
SELECT asin, data_type, title, year, month, day, MAX("timestamp") AS "timestamp", MAX(data_value) AS data_value
FROM (SELECT * REPLACE (CASE WHEN data_type = 'LIGHTING_DEAL' THEN 'LIGHTNING_DEAL' ELSE data_type END AS data_type)
      FROM price_observations)
WHERE data_type <> 'LIGHTNING_DEAL'
GROUP BY asin, data_type, title, year, month, day
