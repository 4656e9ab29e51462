-- Monthly paid advertising totals per advertised listing.
WITH d AS (SELECT campaign_name, start_date FROM campaign_summary WHERE start_date_campaign IS NOT NULL AND start_date IS NOT NULL
             AND NOT (start_date BETWEEN DATE '2018-01-01' AND DATE '2018-07-31')),
t AS (SELECT asin, MAX(product_title) AS title FROM campaign_products WHERE asin IS NOT NULL GROUP BY asin),
p AS (SELECT p.*, t.title FROM campaign_products p JOIN t ON p.asin = t.asin
      JOIN d ON p.campaign_name = d.campaign_name AND p.start_date = d.start_date)
SELECT asin, title AS product_title, CAST(year(start_date) AS INTEGER) AS year, CAST(month(start_date) AS INTEGER) AS month,
       CAST(SUM(impressions) AS BIGINT) AS impressions, CAST(SUM(clicks) AS BIGINT) AS clicks,
       SUM(cost_of_campaign) AS cost_of_campaign, SUM(marketing_campaign_revenue) AS marketing_campaign_revenue,
       CAST(SUM(marketing_campaign_orders) AS BIGINT) AS marketing_campaign_orders,
       CAST(COUNT(DISTINCT campaign_name) AS BIGINT) AS number_of_campaigns
FROM p GROUP BY 1, 2, 3, 4
