-- Keywords ranked by return on ad spend across all campaigns.
WITH d AS (SELECT campaign_name, start_date,
                  CASE WHEN type_advertisement IN ('SB', 'HSA') THEN 'Sponsored Brands (SB)'
                       WHEN type_advertisement = 'SP' THEN 'Sponsored Products (SP)' ELSE type_advertisement END AS type_advertisement,
                  type_campaign, budget
           FROM campaign_summary WHERE start_date_campaign IS NOT NULL AND start_date IS NOT NULL
             AND NOT (start_date BETWEEN DATE '2018-01-01' AND DATE '2018-07-31')),
kd AS (SELECT DISTINCT k.campaign_name, k.start_date, k.keyword, k.match_type, k.keyword_bid, k.enabled AS status, k.impressions,
              k.clicks, k.cost_of_campaign, k.marketing_campaign_orders, k.marketing_campaign_revenue, d.type_advertisement,
              d.type_campaign, d.budget
       FROM campaign_keywords k JOIN d ON k.campaign_name = d.campaign_name AND k.start_date = d.start_date),
a AS (SELECT lower(trim(regexp_replace(keyword, ' +', ' ', 'g'))) AS keyword, match_type,
             SUM(cost_of_campaign) AS cost, SUM(marketing_campaign_revenue) AS revenue,
             CAST(SUM(clicks) AS BIGINT) AS clicks, CAST(SUM(marketing_campaign_orders) AS BIGINT) AS orders
      FROM kd GROUP BY 1, 2)
SELECT keyword, match_type, cost, revenue, clicks, orders, CASE WHEN cost <> 0 THEN revenue / cost END AS roas,
       CAST(row_number() OVER (ORDER BY CASE WHEN cost <> 0 THEN revenue / cost END DESC NULLS LAST, keyword ASC NULLS FIRST, match_type ASC NULLS FIRST) AS INTEGER) AS rank
FROM a
