-- Report year-months with the twelve latest flagged.
WITH m AS (SELECT DISTINCT CAST(year(start_date) AS INTEGER) AS year, CAST(month(start_date) AS INTEGER) AS month
           FROM ordered_report WHERE start_date IS NOT NULL)
SELECT year, month, CASE WHEN row_number() OVER (ORDER BY year DESC, month DESC) <= 12 THEN 1 END AS last_twelve_month FROM m
