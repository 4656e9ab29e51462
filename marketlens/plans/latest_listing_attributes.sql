-- Barcode and title of each listing's most recent report day.
SELECT asin, start_date AS latest_date, ean, product_title FROM (
  SELECT asin, start_date, ean, product_title,
         row_number() OVER (PARTITION BY asin ORDER BY start_date DESC, ean DESC NULLS LAST, product_title DESC NULLS LAST) AS rn
  FROM ordered_report WHERE start_date IS NOT NULL) WHERE rn = 1
