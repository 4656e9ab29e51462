-- Typed measures of the ordered report, row for row.
SELECT asin, start_date,
       CASE WHEN brand IN ('—', 'UNKNOWN', '') THEN NULL ELSE brand END AS brand,
       CASE WHEN product_title IN ('—', 'UNKNOWN', '') THEN NULL ELSE product_title END AS product_title,
       CASE WHEN ordered_revenue IN ('—', 'UNKNOWN', '') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_revenue, '[€%,]', '', 'g') AS DOUBLE) END AS ordered_revenue,
       CASE WHEN ordered_revenue_last_year IN ('—', 'UNKNOWN', '') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_revenue_last_year, '[€%,]', '', 'g') AS DOUBLE) END AS ordered_revenue_last_year,
       CAST(TRUNC(CASE WHEN ordered_units IN ('—', 'UNKNOWN', '') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_units, '[€%,]', '', 'g') AS DOUBLE) END) AS BIGINT) AS ordered_units,
       CASE WHEN ordered_units_last_year IN ('—', 'UNKNOWN', '') THEN NULL ELSE TRY_CAST(regexp_replace(ordered_units_last_year, '[€%,]', '', 'g') AS DOUBLE) END AS ordered_units_last_year,
       CASE WHEN average_sales_price IN ('—', 'UNKNOWN', '') THEN NULL ELSE TRY_CAST(regexp_replace(average_sales_price, '[€%,]', '', 'g') AS DOUBLE) END AS average_sales_price,
       CAST(TRUNC(CASE WHEN subcategory_sales_rank IN ('—', 'UNKNOWN', '') THEN NULL ELSE TRY_CAST(regexp_replace(subcategory_sales_rank, '[€%,]', '', 'g') AS DOUBLE) END) AS BIGINT) AS subcategory_sales_rank,
       CASE WHEN lbb IN ('—', 'UNKNOWN', '') THEN NULL ELSE TRY_CAST(regexp_replace(lbb, '[€%,]', '', 'g') AS DOUBLE) END AS lbb
FROM ordered_report
