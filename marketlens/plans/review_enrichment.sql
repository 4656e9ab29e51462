-- The enrichment state after one run of the lexicon scorer: every review with words.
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
rv AS (SELECT * EXCLUDE (rn) FROM rr WHERE rn = 1),
w AS (SELECT id_review, asin, regexp_extract_all(lower(COALESCE(review_body, '')), '[a-zäöüß]+') AS words FROM rv),
p AS (SELECT *, list_filter(list_transform(words, lambda x: MAP {'hervorragend': 1.0, 'ausgezeichnet': 1.0, 'köstlich': 1.0, 'perfekt': 1.0, 'wunderbar': 1.0, 'großartig': 1.0, 'empfehlenswert': 0.8, 'empfehlen': 0.8, 'super': 0.8, 'top': 0.8, 'prima': 0.8, 'lecker': 0.6, 'gut': 0.5, 'schön': 0.5, 'genuss': 0.5, 'günstig': 0.3, 'schnell': 0.2, 'enttäuscht': -1.0, 'ungenießbar': -1.0, 'fälschung': -1.0, 'kaputt': -1.0, 'schlecht': -0.8, 'ausgelaufen': -0.8, 'teuer': -0.5, 'leider': -0.5, 'nicht': -0.3}[x]), lambda x: x IS NOT NULL) AS pol FROM w),
s AS (SELECT id_review, asin, len(words) > 0 AS has_words,
             CASE WHEN len(pol) > 0 THEN list_sum(pol) / len(pol) ELSE 0.0 END AS score,
             COALESCE(list_sum(list_transform(pol, lambda x: abs(x))), 0.0) AS magnitude,
             array_to_string(list_transform(words, lambda x: COALESCE(MAP {'hervorragend': 'excellent', 'ausgezeichnet': 'excellent', 'köstlich': 'delicious', 'perfekt': 'perfect', 'wunderbar': 'wonderful', 'großartig': 'great', 'empfehlenswert': 'recommendable', 'empfehlen': 'recommend', 'lecker': 'tasty', 'gut': 'good', 'schön': 'nice', 'genuss': 'pleasure', 'günstig': 'cheap', 'schnell': 'fast', 'enttäuscht': 'disappointed', 'ungenießbar': 'inedible', 'fälschung': 'fake', 'kaputt': 'broken', 'schlecht': 'bad', 'ausgelaufen': 'leaked', 'teuer': 'expensive', 'leider': 'sadly', 'nicht': 'not', 'und': 'and', 'sehr': 'very', 'der': 'the', 'die': 'the', 'das': 'the', 'ist': 'is', 'flasche': 'bottle', 'geschenk': 'gift', 'preis': 'price', 'lieferung': 'delivery', 'geschmack': 'taste', 'nase': 'nose', 'abgang': 'finish', 'gaumen': 'palate', 'süß': 'sweet', 'mild': 'mild', 'weich': 'smooth', 'rauchig': 'smoky', 'würzig': 'spicy', 'frucht': 'fruit', 'honig': 'honey', 'eiche': 'oak', 'vanille': 'vanilla', 'verpackung': 'packaging', 'angekommen': 'arrived', 'wieder': 'again', 'kaufen': 'buy', 'lang': 'long', 'kurz': 'short', 'klar': 'clear', 'blumig': 'floral', 'eis': 'ice', 'abend': 'evening', 'freund': 'friend', 'pur': 'neat', 'ölig': 'oily', 'karamell': 'caramel', 'trocken': 'dry', 'zu': 'too'}[x], x)), ' ') AS translation
      FROM p)
SELECT id_review, score, magnitude, translation FROM s WHERE has_words
