-- Calendar attributes with the Sunday-start retail week.
WITH d AS (SELECT start_date FROM ordered_report WHERE start_date IS NOT NULL
           UNION SELECT start_date FROM shipped_report WHERE start_date IS NOT NULL)
SELECT start_date, CAST(year(start_date) AS INTEGER) AS year, CAST(month(start_date) AS INTEGER) AS month,
       CAST(day(start_date) AS INTEGER) AS day, CAST(quarter(start_date) AS INTEGER) AS quarter,
       CAST(weekofyear(start_date) AS INTEGER) AS week,
       CAST(weekofyear(start_date) + CASE WHEN dayofweek(start_date) = 0 THEN 1 ELSE 0 END AS INTEGER) AS week_retail,
       monthname(start_date) AS month_str
FROM d
