-- Six radar vertices per staged campaign-day.
WITH d AS (SELECT * FROM campaign_summary WHERE start_date_campaign IS NOT NULL AND start_date IS NOT NULL
             AND NOT (start_date BETWEEN DATE '2018-01-01' AND DATE '2018-07-31')),
k AS (SELECT campaign_name, start_date,
             CASE WHEN type_advertisement IN ('SB', 'HSA') THEN 'Sponsored Brands (SB)'
                  WHEN type_advertisement = 'SP' THEN 'Sponsored Products (SP)' ELSE type_advertisement END AS type_advertisement,
             cost_of_campaign, CAST(marketing_campaign_units AS DOUBLE) AS orders, CAST(impressions AS DOUBLE) AS impressions,
             marketing_campaign_revenue, CAST(clicks AS DOUBLE) AS clicks FROM d)
SELECT campaign_name, start_date, type_advertisement, 1 AS point, 'Cost' AS result_type, cost_of_campaign AS result, -127 AS x_point, -174 AS y_point FROM k
UNION ALL SELECT campaign_name, start_date, type_advertisement, 2, 'Orders', orders, 127, -174 FROM k
UNION ALL SELECT campaign_name, start_date, type_advertisement, 3, 'Impressions', impressions, 205, 68 FROM k
UNION ALL SELECT campaign_name, start_date, type_advertisement, 4, 'Revenue', marketing_campaign_revenue, 0, 217 FROM k
UNION ALL SELECT campaign_name, start_date, type_advertisement, 5, 'Clicks', clicks, -205, 68 FROM k
UNION ALL SELECT campaign_name, start_date, type_advertisement, 6, 'Cost', cost_of_campaign, -127, -174 FROM k
