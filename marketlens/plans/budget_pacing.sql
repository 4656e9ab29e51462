-- Budget pacing per campaign and month over the staged campaign days.
WITH d AS (SELECT * FROM campaign_summary WHERE start_date_campaign IS NOT NULL AND start_date IS NOT NULL
             AND NOT (start_date BETWEEN DATE '2018-01-01' AND DATE '2018-07-31'))
SELECT campaign_name, CAST(year(start_date) AS INTEGER) AS year, CAST(month(start_date) AS INTEGER) AS month,
       CAST(COUNT(DISTINCT start_date) AS BIGINT) AS active_days,
       CAST(COUNT(DISTINCT CASE WHEN cost_of_campaign > budget THEN start_date END) AS BIGINT) AS over_budget_days,
       SUM(cost_of_campaign) AS spend, SUM(budget) AS budget_total
FROM d GROUP BY 1, 2, 3
