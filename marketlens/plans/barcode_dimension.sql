-- One SKU and coarse hierarchy per barcode.
WITH bm AS (SELECT regexp_replace(trim(material), '^0+', '') AS material, prodh1, prodh1_description, prodh2, prodh2_description, prodh3, prodh3_description, prodh4, prodh4_description, prodh5, prodh5_description, prodh6, prodh6_description, zrptbown_txt,
              CASE WHEN regexp_matches(trim(changedon), '^[0-9]{4}\.[0-9]{2}\.[0-9]{2}$') THEN CAST(try_strptime(trim(changedon), '%Y.%m.%d') AS DATE) END AS ch, CASE WHEN regexp_matches(trim(createdon), '^[0-9]{4}\.[0-9]{2}\.[0-9]{2}$') THEN CAST(try_strptime(trim(createdon), '%Y.%m.%d') AS DATE) END AS cr FROM material_master),
br AS (SELECT *, row_number() OVER (PARTITION BY material ORDER BY ch DESC NULLS LAST, cr DESC NULLS LAST,
        prodh1 DESC NULLS LAST, prodh2 DESC NULLS LAST, prodh3 DESC NULLS LAST, prodh4 DESC NULLS LAST, prodh5 DESC NULLS LAST, prodh6 DESC NULLS LAST, prodh1_description DESC NULLS LAST, prodh2_description DESC NULLS LAST, prodh3_description DESC NULLS LAST, prodh4_description DESC NULLS LAST, prodh5_description DESC NULLS LAST, prodh6_description DESC NULLS LAST,
        zrptbown_txt DESC NULLS LAST) AS rn FROM bm),
kept AS (SELECT * FROM br WHERE rn = 1 AND prodh3 IS NOT NULL AND trim(zrptbown_txt) IS NOT NULL AND trim(zrptbown_txt) <> ''),
bb AS (SELECT DISTINCT regexp_replace(trim(material), '^0+', '') AS material, eanupc FROM material_barcodes WHERE eanupc IS NOT NULL),
bj AS (SELECT bb.eanupc, kept.* EXCLUDE (rn) FROM bb JOIN kept ON bb.material = kept.material),
bx AS (SELECT *, row_number() OVER (PARTITION BY eanupc ORDER BY TRY_CAST(material AS DECIMAL(38,0)) DESC NULLS LAST, material DESC,
        prodh1 DESC NULLS LAST, prodh1_description DESC NULLS LAST, prodh2 DESC NULLS LAST, prodh2_description DESC NULLS LAST, prodh3 DESC NULLS LAST, prodh3_description DESC NULLS LAST, prodh4 DESC NULLS LAST, prodh4_description DESC NULLS LAST, zrptbown_txt DESC NULLS LAST) AS rn FROM bj)
SELECT eanupc, material, prodh1, prodh1_description, prodh2, prodh2_description, prodh3, prodh3_description, prodh4, prodh4_description,
       CASE WHEN upper(trim(zrptbown_txt)) = 'THIRD PARTY' THEN 'THIRD-PARTY' ELSE upper(trim(zrptbown_txt)) END AS brand_partner
FROM bx WHERE rn = 1
