-- Spend, revenue and orders per campaign and month, each campaign-day once.
WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY campaign_name, start_date ORDER BY status) AS rn FROM campaign_summary) WHERE rn = 1)
SELECT campaign_name, CAST(year(start_date) AS INTEGER) AS year, CAST(month(start_date) AS INTEGER) AS month,
       SUM(cost_of_campaign) AS spend, SUM(marketing_campaign_revenue) AS revenue,
       CAST(SUM(marketing_campaign_units) AS BIGINT) AS orders, CAST(COUNT(*) AS BIGINT) AS days
FROM c GROUP BY 1, 2, 3
