-- Advertised-product rows with a canonical title per listing and the campaign's attributes.
WITH d AS (SELECT campaign_name, start_date,
                  CASE WHEN type_advertisement IN ('SB', 'HSA') THEN 'Sponsored Brands (SB)'
                       WHEN type_advertisement = 'SP' THEN 'Sponsored Products (SP)' ELSE type_advertisement END AS type_advertisement,
                  type_campaign, budget,
                  CASE WHEN regexp_matches(trim(start_date_campaign), '^[0-9]{2}.[0-9]{2}.[0-9]{2}$')
                       THEN TRY_CAST('20' || substr(trim(start_date_campaign), 7, 2) || '-' || substr(trim(start_date_campaign), 4, 2) || '-' || substr(trim(start_date_campaign), 1, 2) AS DATE) END AS launch_date
           FROM campaign_summary WHERE start_date_campaign IS NOT NULL AND start_date IS NOT NULL
             AND NOT (start_date BETWEEN DATE '2018-01-01' AND DATE '2018-07-31')),
t AS (SELECT asin, MAX(product_title) AS title FROM campaign_products WHERE asin IS NOT NULL GROUP BY asin)
SELECT p.campaign_name, p.start_date, p.asin, t.title AS product_title, p.enabled AS status, p.impressions, p.clicks,
       p.cost_of_campaign, p.marketing_campaign_orders, p.marketing_campaign_revenue, d.type_advertisement,
       d.type_campaign, d.budget, d.launch_date, CAST(year(p.start_date) AS INTEGER) AS year,
       CAST(month(p.start_date) AS INTEGER) AS month, CAST(day(p.start_date) AS INTEGER) AS day
FROM campaign_products p JOIN t ON p.asin = t.asin
JOIN d ON p.campaign_name = d.campaign_name AND p.start_date = d.start_date
