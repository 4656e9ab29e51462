-- Keyword performance rows tagged with the campaign's configuration scenario.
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
cd AS (SELECT campaign_name, start_date,
        CASE WHEN regexp_matches(trim(start_date_campaign), '^[0-9]{2}.[0-9]{2}.[0-9]{2}$')
             THEN TRY_CAST('20' || substr(trim(start_date_campaign), 7, 2) || '-' || substr(trim(start_date_campaign), 4, 2) || '-' || substr(trim(start_date_campaign), 1, 2) AS DATE) END AS launch_date,
        status, CASE WHEN type_advertisement IN ('SB', 'HSA') THEN 'Sponsored Brands (SB)'
             WHEN type_advertisement = 'SP' THEN 'Sponsored Products (SP)' ELSE type_advertisement END AS type_advertisement,
        type_campaign, budget, impressions, clicks, cost_of_campaign, marketing_campaign_units AS marketing_campaign_orders,
        marketing_campaign_revenue
   FROM campaign_summary WHERE start_date_campaign IS NOT NULL AND start_date IS NOT NULL
     AND NOT (start_date BETWEEN DATE '2018-01-01' AND DATE '2018-07-31')),
kd AS (SELECT k.campaign_name, k.start_date, k.keyword, k.match_type, k.keyword_bid, k.enabled AS status, k.impressions,
        k.clicks, k.cost_of_campaign, k.marketing_campaign_orders, k.marketing_campaign_revenue, cd.type_advertisement,
        cd.type_campaign, cd.budget FROM campaign_keywords k JOIN cd ON k.campaign_name = cd.campaign_name AND k.start_date = cd.start_date),
ct AS (SELECT asin, MAX(product_title) AS title FROM campaign_products WHERE asin IS NOT NULL GROUP BY asin),
pd AS (SELECT p.campaign_name, p.start_date, p.asin, ct.title AS product_title, p.enabled AS status, p.impressions, p.clicks,
        p.cost_of_campaign, p.marketing_campaign_orders, p.marketing_campaign_revenue, cd.type_advertisement
   FROM campaign_products p JOIN ct ON p.asin = ct.asin JOIN cd ON p.campaign_name = cd.campaign_name AND p.start_date = cd.start_date),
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
          FROM (SELECT DISTINCT campaign_name FROM campaign_products) c LEFT JOIN cagg ON c.campaign_name = cagg.campaign_name),
bl AS (SELECT prodh4 AS code, CASE WHEN regexp_matches(trim(changedon), '^[0-9]{4}\.[0-9]{2}\.[0-9]{2}$') THEN CAST(try_strptime(trim(changedon), '%Y.%m.%d') AS DATE) END AS ch, prodh2_description, prodh3_description, prodh4_description,
              upper(trim(zrptbown_txt)) AS bp FROM material_master WHERE prodh4 IS NOT NULL),
blr AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY ch DESC NULLS LAST, prodh2_description DESC NULLS LAST,
        prodh3_description DESC NULLS LAST, prodh4_description DESC NULLS LAST, bp DESC NULLS LAST) AS rn FROM bl),
b1 AS (SELECT * FROM blr WHERE rn = 1),
kj AS (SELECT kd.*, chier.prodh2_description AS h2, chier.prodh3_description AS h3, chier.prodh4_description AS h4,
              chier.brand_partner AS hb, b1.code AS hit, b1.prodh2_description AS n2, b1.prodh3_description AS n3,
              b1.prodh4_description AS n4, b1.bp AS nb
       FROM kd LEFT JOIN chier ON kd.campaign_name = chier.campaign_name
       LEFT JOIN b1 ON CASE WHEN strpos(kd.campaign_name, '-') > 0 THEN trim(split_part(kd.campaign_name, '-', 2)) END = b1.code),
ks AS (SELECT campaign_name, start_date, keyword, match_type, keyword_bid, type_advertisement, impressions, clicks,
              cost_of_campaign, marketing_campaign_orders, marketing_campaign_revenue,
              COALESCE(h2, CASE WHEN hit IS NOT NULL THEN n2 ELSE 'MIXED' END) AS prodh2_description,
              COALESCE(h3, CASE WHEN hit IS NOT NULL THEN n3 ELSE 'MIXED FAMILIES' END) AS prodh3_description,
              COALESCE(h4, CASE WHEN hit IS NOT NULL THEN n4 ELSE 'MIXED BRANDS' END) AS prodh4_description,
              CASE WHEN COALESCE(hb, CASE WHEN hit IS NOT NULL THEN nb ELSE 'OTHERS' END) = 'THIRD PARTY' THEN 'THIRD-PARTY'
                   ELSE COALESCE(hb, CASE WHEN hit IS NOT NULL THEN nb ELSE 'OTHERS' END) END AS brand_partner
       FROM kj),
skw AS (SELECT campaign_name, start_date, list_sort(list_distinct(list(keyword))) AS kws,
               SUM(CAST(keyword_bid AS DECIMAL(30,6))) AS bid FROM (SELECT DISTINCT * FROM kd) GROUP BY 1, 2),
sti AS (SELECT campaign_name, start_date, list_sort(list_distinct(list(product_title))) AS tis FROM pd GROUP BY 1, 2),
sq AS (SELECT DISTINCT cd.campaign_name, cd.start_date, skw.kws, skw.bid, sti.tis FROM cd
       JOIN skw ON cd.campaign_name = skw.campaign_name AND cd.start_date = skw.start_date
       JOIN sti ON cd.campaign_name = sti.campaign_name AND cd.start_date = sti.start_date),
sc AS (SELECT *, CASE WHEN lag(start_date) OVER w IS NULL THEN 0
                      WHEN (kws <> lag(kws) OVER w) OR (tis <> lag(tis) OVER w) OR COALESCE(bid <> lag(bid) OVER w, FALSE) THEN 1
                      ELSE 0 END AS chg FROM sq WINDOW w AS (PARTITION BY campaign_name ORDER BY start_date)),
scen AS (SELECT campaign_name, start_date,
                CAST(SUM(chg) OVER (PARTITION BY campaign_name ORDER BY start_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS scenario
         FROM sc)
SELECT scen.scenario, ks.campaign_name, ks.start_date, ks.keyword, ks.match_type, ks.type_advertisement, ks.keyword_bid,
       ks.impressions, ks.clicks, ks.cost_of_campaign, ks.marketing_campaign_orders, ks.marketing_campaign_revenue,
       ks.prodh4_description, ks.brand_partner
FROM ks JOIN scen ON ks.campaign_name = scen.campaign_name AND ks.start_date = scen.start_date
WHERE ks.type_advertisement IS NOT NULL AND ks.match_type IS NOT NULL
