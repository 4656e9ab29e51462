-- Known codes one typing error away from listing codes that match nothing.
WITH known AS (SELECT DISTINCT * FROM (
        SELECT regexp_replace(trim(material), '^0+', '') AS code, 'sku' AS kind FROM material_barcodes
        UNION ALL SELECT regexp_replace(CAST(eanupc AS VARCHAR), '^0+', ''), 'barcode' FROM material_barcodes) WHERE code <> ''),
listed AS (SELECT DISTINCT * FROM (
        SELECT asin, regexp_replace(trim(eanupc), '^0+', '') AS code FROM listing_barcodes
        UNION ALL SELECT asin, regexp_replace(trim(model_number), '^0+', '') FROM product_catalog) WHERE code <> ''),
pairs AS (SELECT l.asin, l.code, k.kind, k.code AS suggestion, lpad(l.code, 13, '0') AS padded
          FROM listed l JOIN known k ON damerau_levenshtein(l.code, k.code) = 1
          WHERE l.code NOT IN (SELECT code FROM known))
SELECT asin, code, kind, suggestion,
       CASE WHEN regexp_full_match(code, '[0-9]{1,13}')
            THEN CAST(list_sum(list_transform(range(1, 14), lambda i: CAST(substr(padded, i, 1) AS INTEGER) * CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END)) % 10 = 0 AS INTEGER)
       END AS check_digit_ok
FROM pairs
