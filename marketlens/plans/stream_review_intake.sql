-- Parsed reviews as the stream keeps them once everything has arrived.
WITH rp AS (SELECT *, regexp_split_to_array(trim("date"), ' +') AS parts FROM review_pages WHERE asin IS NOT NULL AND asin <> 'asin'),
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
rv AS (SELECT * EXCLUDE (rn) FROM rr WHERE rn = 1)
SELECT id_review, asin, review_date, rating, likes, verified_buy FROM rv
