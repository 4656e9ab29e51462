-- Daily ordered units as 9-litre cases and 0.7-litre bottles.
WITH u AS (SELECT asin, start_date, SUM(CASE WHEN ordered_units IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_units, '[€%,]', '', 'g') AS DOUBLE) END) AS ordered_units
           FROM (SELECT DISTINCT * FROM ordered_report WHERE start_date IS NOT NULL) GROUP BY asin, start_date),
c AS (SELECT asin, product_title, row_number() OVER (PARTITION BY asin ORDER BY ean DESC NULLS LAST, product_title DESC NULLS LAST, parent_asin DESC NULLS LAST) AS rn FROM product_catalog),
p AS (SELECT asin, regexp_extract(product_title, '\(\s*([0-9]+)\s*[xX]\s*([0-9]+(?:[.,][0-9]+)?)\s*[lL]\s*\)', 1) AS n,
             regexp_extract(product_title, '\(\s*([0-9]+)\s*[xX]\s*([0-9]+(?:[.,][0-9]+)?)\s*[lL]\s*\)', 2) AS s FROM c WHERE rn = 1),
k AS (SELECT asin, CASE WHEN n IS NULL OR n = '' OR TRY_CAST(n AS BIGINT) > 1000 OR TRY_CAST(n AS BIGINT) IS NULL THEN 1 ELSE TRY_CAST(n AS BIGINT) END AS nb,
             CASE WHEN s IS NULL OR s = '' THEN NULL ELSE CAST(round(TRY_CAST(replace(s, ',', '.') AS DOUBLE) * 1000) AS INTEGER) END AS sz FROM p)
SELECT u.asin, u.start_date, u.ordered_units, CAST(COALESCE(k.nb, 1) AS INTEGER) AS num_bottles, k.sz AS size_ml,
       COALESCE(k.nb, 1) * CAST(k.sz AS DOUBLE) * u.ordered_units / 9000 AS volume_9l,
       COALESCE(k.nb, 1) * CAST(k.sz AS DOUBLE) * u.ordered_units / 700 AS bottles_07
FROM u LEFT JOIN k ON u.asin = k.asin
