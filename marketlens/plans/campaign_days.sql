-- Staged daily campaign report.
SELECT campaign_name, start_date,
       CASE WHEN regexp_matches(trim(start_date_campaign), '^[0-9]{2}.[0-9]{2}.[0-9]{2}$')
            THEN TRY_CAST('20' || substr(trim(start_date_campaign), 7, 2) || '-' || substr(trim(start_date_campaign), 4, 2) || '-' || substr(trim(start_date_campaign), 1, 2) AS DATE) END AS launch_date,
       status,
       CASE WHEN type_advertisement IN ('SB', 'HSA') THEN 'Sponsored Brands (SB)'
            WHEN type_advertisement = 'SP' THEN 'Sponsored Products (SP)' ELSE type_advertisement END AS type_advertisement,
       type_campaign, budget, impressions, clicks, cost_of_campaign, marketing_campaign_units AS marketing_campaign_orders,
       marketing_campaign_revenue, CAST(year(start_date) AS INTEGER) AS year, CAST(month(start_date) AS INTEGER) AS month,
       CAST(day(start_date) AS INTEGER) AS day, CAST(quarter(start_date) AS INTEGER) AS quarter,
       CAST(weekofyear(start_date) AS INTEGER) AS week, monthname(start_date) AS month_str
FROM campaign_summary
WHERE start_date_campaign IS NOT NULL AND start_date IS NOT NULL
  AND NOT (start_date BETWEEN DATE '2018-01-01' AND DATE '2018-07-31')
