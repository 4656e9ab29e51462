-- Bottles per pack and bottle size read from catalog titles.
WITH t AS (SELECT DISTINCT asin, product_title FROM product_catalog WHERE product_title IS NOT NULL),
m AS (SELECT asin, product_title,
             regexp_extract(product_title, '\(\s*([0-9]+)\s*[xX]\s*([0-9]+(?:[.,][0-9]+)?)\s*[lL]\s*\)', 1) AS n,
             regexp_extract(product_title, '\(\s*([0-9]+)\s*[xX]\s*([0-9]+(?:[.,][0-9]+)?)\s*[lL]\s*\)', 2) AS s
      FROM t)
SELECT asin, product_title,
       CAST(CASE WHEN n = '' OR TRY_CAST(n AS BIGINT) > 1000 OR TRY_CAST(n AS BIGINT) IS NULL THEN 1 ELSE TRY_CAST(n AS BIGINT) END AS INTEGER) AS num_bottles,
       CASE WHEN s = '' THEN NULL ELSE CAST(round(TRY_CAST(replace(s, ',', '.') AS DOUBLE) * 1000) AS INTEGER) END AS size_ml
FROM m
