-- Advertising-driven share of ordered revenue per brand and month.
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
od AS (SELECT asin, start_date, SUM(CASE WHEN ordered_revenue IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_revenue, '[€%,]', '', 'g') AS DOUBLE) END) AS ordered_revenue, SUM(CASE WHEN ordered_units IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_units, '[€%,]', '', 'g') AS DOUBLE) END) AS ordered_units
       FROM (SELECT DISTINCT * FROM ordered_report WHERE start_date IS NOT NULL) GROUP BY asin, start_date),
cd AS (SELECT campaign_name, start_date,
        CASE WHEN regexp_matches(trim(start_date_campaign), '^[0-9]{2}.[0-9]{2}.[0-9]{2}$')
             THEN TRY_CAST('20' || substr(trim(start_date_campaign), 7, 2) || '-' || substr(trim(start_date_campaign), 4, 2) || '-' || substr(trim(start_date_campaign), 1, 2) AS DATE) END AS launch_date,
        status, CASE WHEN type_advertisement IN ('SB', 'HSA') THEN 'Sponsored Brands (SB)'
             WHEN type_advertisement = 'SP' THEN 'Sponsored Products (SP)' ELSE type_advertisement END AS type_advertisement,
        type_campaign, budget, impressions, clicks, cost_of_campaign, marketing_campaign_units AS marketing_campaign_orders,
        marketing_campaign_revenue
   FROM campaign_summary WHERE start_date_campaign IS NOT NULL AND start_date IS NOT NULL
     AND NOT (start_date BETWEEN DATE '2018-01-01' AND DATE '2018-07-31')),
ads AS (SELECT p.asin, p.start_date, p.campaign_name, p.marketing_campaign_revenue AS revenue
        FROM campaign_products p JOIN cd ON p.campaign_name = cd.campaign_name AND p.start_date = cd.start_date WHERE p.asin IS NOT NULL),
org AS (SELECT ads.asin, ads.start_date, MAX(od.ordered_revenue) - SUM(ads.revenue) AS revenue
        FROM ads LEFT JOIN od ON ads.asin = od.asin AND ads.start_date = od.start_date GROUP BY 1, 2),
m AS (SELECT COALESCE(lh.prodh4_description, 'UNASSIGNED BRAND') AS brand, CAST(year(x.start_date) AS INTEGER) AS year,
             CAST(month(x.start_date) AS INTEGER) AS month, SUM(CASE WHEN x.paid THEN x.revenue END) AS paid_revenue,
             SUM(CASE WHEN NOT x.paid THEN x.revenue END) AS organic_revenue
      FROM (SELECT asin, start_date, revenue, TRUE AS paid FROM ads UNION ALL SELECT asin, start_date, revenue, FALSE FROM org) x
      LEFT JOIN lh ON x.asin = lh.asin GROUP BY 1, 2, 3)
SELECT *, CASE WHEN paid_revenue + organic_revenue <> 0 THEN paid_revenue / (paid_revenue + organic_revenue) END AS paid_share FROM m
