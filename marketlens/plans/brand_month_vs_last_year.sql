-- Brand revenue per month over the latest twelve months against the same listing-days a year earlier.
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
fo AS (SELECT asin, start_date, MAX(product_title) AS title, SUM(CASE WHEN ordered_revenue IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_revenue, '[€%,]', '', 'g') AS DOUBLE) END) AS ordered_revenue,
              SUM(CASE WHEN ordered_units IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_units, '[€%,]', '', 'g') AS DOUBLE) END) AS ordered_units
       FROM (SELECT DISTINCT * FROM ordered_report WHERE start_date IS NOT NULL) GROUP BY asin, start_date),
fs AS (SELECT asin, start_date, MAX(product_title) AS title, SUM(CASE WHEN shipped_revenue IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(shipped_revenue, '[€%,]', '', 'g') AS DOUBLE) END) AS shipped_revenue,
              SUM(CASE WHEN shipped_units IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(shipped_units, '[€%,]', '', 'g') AS DOUBLE) END) AS shipped_units FROM shipped_report WHERE start_date IS NOT NULL GROUP BY asin, start_date),
fm AS (SELECT COALESCE(fo.asin, fs.asin) AS asin, COALESCE(fo.start_date, fs.start_date) AS start_date,
              fo.ordered_revenue, fs.shipped_revenue
       FROM fo FULL OUTER JOIN fs ON fo.asin = fs.asin AND fo.start_date = fs.start_date),
lym AS (SELECT a.*, b.ordered_revenue AS ordered_revenue_ly, b.shipped_revenue AS shipped_revenue_ly
        FROM fm a LEFT JOIN fm b ON a.asin = b.asin AND year(b.start_date) = year(a.start_date) - 1
         AND month(b.start_date) = month(a.start_date) AND day(b.start_date) = day(a.start_date)),
months AS (SELECT year, month FROM (SELECT DISTINCT CAST(year(start_date) AS INTEGER) AS year, CAST(month(start_date) AS INTEGER) AS month FROM fm)
           ORDER BY year DESC, month DESC LIMIT 12)
SELECT COALESCE(lh.prodh4_description, 'UNASSIGNED BRAND') AS brand, CAST(year(lym.start_date) AS INTEGER) AS year,
       CAST(month(lym.start_date) AS INTEGER) AS month, SUM(lym.ordered_revenue) AS ordered_revenue,
       SUM(lym.shipped_revenue) AS shipped_revenue, SUM(ordered_revenue_ly) AS ordered_revenue_ly,
       SUM(shipped_revenue_ly) AS shipped_revenue_ly
FROM lym JOIN months ON year(lym.start_date) = months.year AND month(lym.start_date) = months.month
LEFT JOIN lh ON lym.asin = lh.asin GROUP BY 1, 2, 3
