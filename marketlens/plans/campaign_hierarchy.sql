-- One product hierarchy per campaign, mixed where its listings disagree.
WITH mb AS (SELECT DISTINCT regexp_replace(trim(material), '^0+', '') AS material, eanupc FROM material_barcodes WHERE eanupc IS NOT NULL),
lbc AS (SELECT DISTINCT asin, CAST(trim(eanupc) AS BIGINT) AS eanupc FROM listing_barcodes WHERE regexp_matches(trim(eanupc), '^[0-9]+$')),
xa AS (SELECT lbc.asin, lbc.eanupc, mb.material FROM lbc LEFT JOIN mb ON lbc.eanupc = mb.eanupc),
xm AS (SELECT DISTINCT asin, regexp_replace(trim(model_number), '^0+', '') AS sku,
              CASE WHEN regexp_matches(trim(model_number), '^[0-9]+$') THEN TRY_CAST(trim(model_number) AS BIGINT) END AS num
       FROM product_catalog WHERE model_number IS NOT NULL AND regexp_replace(trim(model_number), '^0+', '') <> ''),
xb AS (SELECT xm.asin, mb.eanupc, mb.material FROM xm JOIN mb ON xm.sku = mb.material),
xc AS (SELECT xm.asin, mb.eanupc, mb.material FROM xm JOIN mb ON xm.num = mb.eanupc),
xp AS (SELECT DISTINCT asin, eanupc FROM (SELECT asin, eanupc FROM xb UNION ALL SELECT asin, eanupc FROM xc)),
xd AS (SELECT xp.asin, xp.eanupc, mb.material FROM xp JOIN mb ON xp.eanupc = mb.eanupc),
xw AS (SELECT DISTINCT asin, eanupc, material FROM (SELECT * FROM xa UNION ALL SELECT * FROM xb UNION ALL SELECT * FROM xc UNION ALL SELECT * FROM xd)),
mv AS (SELECT regexp_replace(trim(material), '^0+', '') AS material, prodh1, prodh1_description, prodh2, prodh2_description, prodh3, prodh3_description, prodh4, prodh4_description, prodh5, prodh5_description, prodh6, prodh6_description, zrptbown_txt, size,
              CASE WHEN regexp_matches(trim(changedon), '^[0-9]{4}\.[0-9]{2}\.[0-9]{2}$') THEN CAST(try_strptime(trim(changedon), '%Y.%m.%d') AS DATE) END AS ch, CASE WHEN regexp_matches(trim(createdon), '^[0-9]{4}\.[0-9]{2}\.[0-9]{2}$') THEN CAST(try_strptime(trim(createdon), '%Y.%m.%d') AS DATE) END AS cr FROM material_master),
hcand AS (SELECT c.asin, mv.* EXCLUDE (material) FROM (SELECT DISTINCT asin, material FROM xw WHERE material IS NOT NULL) c
          JOIN mv ON c.material = mv.material
          WHERE trim(mv.zrptbown_txt) IS NOT NULL AND trim(mv.zrptbown_txt) <> '' AND lower(trim(mv.zrptbown_txt)) <> 'not applicable'),
hr AS (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY ch DESC NULLS LAST, cr DESC NULLS LAST,
         prodh1 DESC NULLS LAST, prodh2 DESC NULLS LAST, prodh3 DESC NULLS LAST, prodh4 DESC NULLS LAST, prodh5 DESC NULLS LAST, prodh6 DESC NULLS LAST, prodh1_description DESC NULLS LAST, prodh2_description DESC NULLS LAST, prodh3_description DESC NULLS LAST, prodh4_description DESC NULLS LAST, prodh5_description DESC NULLS LAST, prodh6_description DESC NULLS LAST,
         zrptbown_txt DESC NULLS LAST, size DESC NULLS LAST) AS rn FROM hcand),
lh AS (SELECT asin, prodh1, prodh1_description, prodh2, prodh2_description, prodh3, prodh3_description, prodh4, prodh4_description, prodh5, prodh5_description, prodh6, prodh6_description, upper(trim(zrptbown_txt)) AS brand_partner,
              CAST(TRUNC(TRY_CAST(trim(size) AS DOUBLE)) AS INTEGER) AS size FROM hr WHERE rn = 1 AND prodh3 IS NOT NULL),
cpairs AS (SELECT DISTINCT campaign_name, asin FROM campaign_products WHERE asin IS NOT NULL),
cph AS (SELECT cpairs.campaign_name, lh.* EXCLUDE (asin) FROM cpairs JOIN lh ON cpairs.asin = lh.asin),
cagg AS (SELECT campaign_name,
   CASE WHEN MIN(prodh1_description) <> MAX(prodh1_description) THEN 'MIXED' ELSE MAX(prodh1_description) END AS prodh1_description,
   CASE WHEN MIN(prodh2_description) <> MAX(prodh2_description) THEN 'MIXED FAMILIES' ELSE MAX(prodh2_description) END AS prodh2_description,
   CASE WHEN MIN(prodh3_description) <> MAX(prodh3_description) THEN 'MIXED BRANDS' ELSE MAX(prodh3_description) END AS prodh3_description,
   CASE WHEN MIN(prodh4_description) <> MAX(prodh4_description) THEN 'OTHERS' ELSE MAX(prodh4_description) END AS prodh4_description,
   CASE WHEN MIN(brand_partner) <> MAX(brand_partner) THEN 'OTHERS' ELSE MAX(brand_partner) END AS brand_partner
   FROM cph GROUP BY campaign_name),
chier AS (SELECT c.campaign_name, cagg.prodh1_description, cagg.prodh2_description, cagg.prodh3_description,
                 cagg.prodh4_description, cagg.brand_partner
          FROM (SELECT DISTINCT campaign_name FROM campaign_products) c LEFT JOIN cagg ON c.campaign_name = cagg.campaign_name)
SELECT * FROM chier
