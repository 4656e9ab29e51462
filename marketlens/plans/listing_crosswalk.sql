-- Listing-to-SKU links by tracker barcode, model number and shared barcodes.
WITH mb AS (SELECT DISTINCT regexp_replace(trim(material), '^0+', '') AS material, eanupc FROM material_barcodes WHERE eanupc IS NOT NULL),
lb AS (SELECT DISTINCT asin, CAST(trim(eanupc) AS BIGINT) AS eanupc FROM listing_barcodes WHERE regexp_matches(trim(eanupc), '^[0-9]+$')),
a AS (SELECT lb.asin, lb.eanupc, mb.material FROM lb LEFT JOIN mb ON lb.eanupc = mb.eanupc),
m AS (SELECT DISTINCT asin, regexp_replace(trim(model_number), '^0+', '') AS sku,
             CASE WHEN regexp_matches(trim(model_number), '^[0-9]+$') THEN TRY_CAST(trim(model_number) AS BIGINT) END AS num
      FROM product_catalog WHERE model_number IS NOT NULL AND regexp_replace(trim(model_number), '^0+', '') <> ''),
b AS (SELECT m.asin, mb.eanupc, mb.material FROM m JOIN mb ON m.sku = mb.material),
c AS (SELECT m.asin, mb.eanupc, mb.material FROM m JOIN mb ON m.num = mb.eanupc),
pairs AS (SELECT DISTINCT asin, eanupc FROM (SELECT asin, eanupc FROM b UNION ALL SELECT asin, eanupc FROM c)),
dd AS (SELECT pairs.asin, pairs.eanupc, mb.material FROM pairs JOIN mb ON pairs.eanupc = mb.eanupc)
SELECT DISTINCT asin, eanupc, material FROM (SELECT * FROM a UNION ALL SELECT * FROM b UNION ALL SELECT * FROM c UNION ALL SELECT * FROM dd)
