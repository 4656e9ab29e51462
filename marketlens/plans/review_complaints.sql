-- The twenty words most typical of each brand's bad reviews.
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
rp AS (SELECT *, regexp_split_to_array(trim("date"), ' +') AS parts FROM review_pages WHERE asin IS NOT NULL AND asin <> 'asin'),
rq AS (SELECT id_review, asin, review_title, review_body,
              TRY_CAST(replace(parts[1], '.', '') AS INTEGER) AS day,
              CAST(COALESCE(list_position(['Januar','Februar','März','April','Mai','Juni','Juli','August','September','Oktober','November','Dezember'], parts[2]), 0) AS INTEGER) AS month,
              TRY_CAST(parts[3] AS INTEGER) AS year,
              TRY_CAST(substr(rating, 1, 1) AS INTEGER) AS rating,
              CAST(CASE WHEN helpful_vote IS NULL THEN 0
                   WHEN TRY_CAST(regexp_extract(trim(helpful_vote), '^([0-9]+)', 1) AS INTEGER) > 0 THEN TRY_CAST(regexp_extract(trim(helpful_vote), '^([0-9]+)', 1) AS INTEGER)
                   WHEN trim(helpful_vote) <> '' THEN 1 ELSE 0 END AS INTEGER) AS likes,
              CASE WHEN verified_buy IS NOT NULL AND verified_buy <> 'null' THEN 1 ELSE 0 END AS verified_buy
       FROM rp),
rd AS (SELECT *, CASE WHEN month > 0 THEN TRY_CAST(CAST(year AS VARCHAR) || '-' || lpad(CAST(month AS VARCHAR), 2, '0') || '-' || lpad(CAST(day AS VARCHAR), 2, '0') AS DATE) END AS review_date FROM rq),
rr AS (SELECT *, row_number() OVER (PARTITION BY id_review ORDER BY likes DESC NULLS LAST, review_body DESC NULLS LAST,
        asin DESC NULLS LAST, review_date DESC NULLS LAST, day DESC NULLS LAST, month DESC NULLS LAST, year DESC NULLS LAST,
        rating DESC NULLS LAST, verified_buy DESC NULLS LAST, review_title DESC NULLS LAST) AS rn FROM rd),
rv AS (SELECT * EXCLUDE (rn) FROM rr WHERE rn = 1),
report AS (SELECT rv.id_review, rv.asin, rv.review_date, rv.day, rv.month, rv.year, rv.rating, rv.likes, rv.verified_buy,
       rv.review_title, rv.review_body, lh.prodh4_description, lh.brand_partner
FROM rv LEFT JOIN lh ON rv.asin = lh.asin),
said AS (SELECT prodh4_description AS brand, rating <= 2 AS bad,
                unnest(list_distinct(list_transform(regexp_extract_all(concat_ws(' ', review_title, review_body), '\p{L}+'), lambda w: lower(w)))) AS word
         FROM report WHERE rating IN (1, 2, 4, 5)),
counts AS (SELECT brand, word, COUNT(*) FILTER (bad) AS bad_reviews, COUNT(*) FILTER (NOT bad) AS good_reviews FROM said GROUP BY ALL)
SELECT brand, CAST(row_number() OVER (PARTITION BY brand ORDER BY (bad_reviews + 1) / (good_reviews + 1) DESC, bad_reviews DESC, word) AS INTEGER) AS rank,
       word, bad_reviews, good_reviews
FROM counts WHERE bad_reviews > 0 QUALIFY rank <= 20
