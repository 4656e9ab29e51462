-- Deal durations, as the stream keeps them once everything has arrived.
WITH de AS (SELECT DISTINCT asin, title, 'LIGHTNING_DEAL' AS data_type, "timestamp", data_value, year, month, day
           FROM price_observations WHERE data_type IN ('LIGHTING_DEAL', 'LIGHTNING_DEAL')),
dl AS (SELECT *, CAST(floor(epoch_us(lead("timestamp") OVER (PARTITION BY asin ORDER BY "timestamp", data_value, title, year, month, day)) / 1e6
                          - epoch_us("timestamp") / 1e6) AS BIGINT) AS s FROM de),
deals AS (SELECT asin, title, "timestamp", data_value, s AS duration_seconds, CAST(floor(s / 3600) AS INTEGER) AS hours, CAST(floor((s - 3600 * floor(s / 3600)) / 60) AS INTEGER) AS minutes, CAST(s - 3600 * floor(s / 3600) - 60 * floor((s - 3600 * floor(s / 3600)) / 60) AS INTEGER) AS seconds,
       CAST(floor(s / 3600) AS BIGINT) || ':' || CAST(floor((s - 3600 * floor(s / 3600)) / 60) AS BIGINT) || ':' ||
            CAST(s - 3600 * floor(s / 3600) - 60 * floor((s - 3600 * floor(s / 3600)) / 60) AS BIGINT) AS duration
       FROM dl WHERE data_value IS NOT NULL AND data_value <> -1)
SELECT asin, title, "timestamp", data_value, duration_seconds, hours, minutes, seconds, duration FROM deals
