-- Keyword rows with the campaign's kind, type and budget.
WITH d AS (SELECT campaign_name, start_date,
                  CASE WHEN type_advertisement IN ('SB', 'HSA') THEN 'Sponsored Brands (SB)'
                       WHEN type_advertisement = 'SP' THEN 'Sponsored Products (SP)' ELSE type_advertisement END AS type_advertisement,
                  type_campaign, budget
           FROM campaign_summary WHERE start_date_campaign IS NOT NULL AND start_date IS NOT NULL
             AND NOT (start_date BETWEEN DATE '2018-01-01' AND DATE '2018-07-31'))
SELECT k.campaign_name, k.start_date, k.keyword, k.match_type, k.keyword_bid, k.enabled AS status, k.impressions,
       k.clicks, k.cost_of_campaign, k.marketing_campaign_orders, k.marketing_campaign_revenue, d.type_advertisement,
       d.type_campaign, d.budget, CAST(year(k.start_date) AS INTEGER) AS year, CAST(month(k.start_date) AS INTEGER) AS month,
       CAST(day(k.start_date) AS INTEGER) AS day
FROM campaign_keywords k JOIN d ON k.campaign_name = d.campaign_name AND k.start_date = d.start_date
