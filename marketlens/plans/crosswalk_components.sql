-- Connected families of listings, barcodes and SKUs, labelled by their smallest node.
WITH RECURSIVE lb AS (SELECT asin, CASE WHEN regexp_matches(trim(eanupc), '^[0-9]+$') THEN TRY_CAST(trim(eanupc) AS BIGINT) END AS bar FROM listing_barcodes),
mb AS (SELECT regexp_replace(trim(material), '^0+', '') AS sku, ean, eanupc FROM material_barcodes),
cat AS (SELECT asin, regexp_replace(trim(model_number), '^0+', '') AS sku,
               CASE WHEN regexp_matches(trim(model_number), '^[0-9]+$') THEN TRY_CAST(trim(model_number) AS BIGINT) END AS num FROM product_catalog),
e AS (SELECT 'A:' || asin AS s, 'B:' || CAST(bar AS VARCHAR) AS d FROM lb WHERE bar IS NOT NULL
      UNION SELECT 'S:' || sku, 'B:' || CAST(ean AS VARCHAR) FROM mb WHERE ean IS NOT NULL
      UNION SELECT 'S:' || sku, 'B:' || CAST(eanupc AS VARCHAR) FROM mb WHERE eanupc IS NOT NULL
      UNION SELECT 'A:' || cat.asin, 'S:' || cat.sku FROM cat WHERE cat.sku IN (SELECT sku FROM mb) AND cat.sku IS NOT NULL AND cat.sku <> ''
      UNION SELECT 'A:' || asin, 'B:' || CAST(num AS VARCHAR) FROM cat WHERE num IS NOT NULL),
ee AS (SELECT s, d FROM e WHERE s <> d UNION SELECT d, s FROM e WHERE s <> d),
nodes AS (SELECT 'A:' || asin AS n FROM product_catalog UNION SELECT 'A:' || asin FROM listing_barcodes UNION SELECT s FROM ee),
reach(n, r) AS (SELECT n, n FROM nodes UNION SELECT reach.n, ee.d FROM reach JOIN ee ON reach.r = ee.s)
SELECT n AS node, MIN(r) AS component FROM reach GROUP BY n
