-- Spend and return of each campaign configuration against the one before.
WITH cd AS (SELECT campaign_name, start_date,
        CASE WHEN regexp_matches(trim(start_date_campaign), '^[0-9]{2}.[0-9]{2}.[0-9]{2}$')
             THEN TRY_CAST('20' || substr(trim(start_date_campaign), 7, 2) || '-' || substr(trim(start_date_campaign), 4, 2) || '-' || substr(trim(start_date_campaign), 1, 2) AS DATE) END AS launch_date,
        status, CASE WHEN type_advertisement IN ('SB', 'HSA') THEN 'Sponsored Brands (SB)'
             WHEN type_advertisement = 'SP' THEN 'Sponsored Products (SP)' ELSE type_advertisement END AS type_advertisement,
        type_campaign, budget, impressions, clicks, cost_of_campaign, marketing_campaign_units AS marketing_campaign_orders,
        marketing_campaign_revenue
   FROM campaign_summary WHERE start_date_campaign IS NOT NULL AND start_date IS NOT NULL
     AND NOT (start_date BETWEEN DATE '2018-01-01' AND DATE '2018-07-31')),
kd AS (SELECT k.campaign_name, k.start_date, k.keyword, k.match_type, k.keyword_bid, k.enabled AS status, k.impressions,
        k.clicks, k.cost_of_campaign, k.marketing_campaign_orders, k.marketing_campaign_revenue, cd.type_advertisement,
        cd.type_campaign, cd.budget FROM campaign_keywords k JOIN cd ON k.campaign_name = cd.campaign_name AND k.start_date = cd.start_date),
ct AS (SELECT asin, MAX(product_title) AS title FROM campaign_products WHERE asin IS NOT NULL GROUP BY asin),
pd AS (SELECT p.campaign_name, p.start_date, p.asin, ct.title AS product_title, p.enabled AS status, p.impressions, p.clicks,
        p.cost_of_campaign, p.marketing_campaign_orders, p.marketing_campaign_revenue, cd.type_advertisement
   FROM campaign_products p JOIN ct ON p.asin = ct.asin JOIN cd ON p.campaign_name = cd.campaign_name AND p.start_date = cd.start_date),
skw AS (SELECT campaign_name, start_date, list_sort(list_distinct(list(keyword))) AS kws,
               SUM(CAST(keyword_bid AS DECIMAL(30,6))) AS bid FROM (SELECT DISTINCT * FROM kd) GROUP BY 1, 2),
sti AS (SELECT campaign_name, start_date, list_sort(list_distinct(list(product_title))) AS tis FROM pd GROUP BY 1, 2),
sq AS (SELECT DISTINCT cd.campaign_name, cd.start_date, skw.kws, skw.bid, sti.tis FROM cd
       JOIN skw ON cd.campaign_name = skw.campaign_name AND cd.start_date = skw.start_date
       JOIN sti ON cd.campaign_name = sti.campaign_name AND cd.start_date = sti.start_date),
sc AS (SELECT *, CASE WHEN lag(start_date) OVER w IS NULL THEN 0
                      WHEN (kws <> lag(kws) OVER w) OR (tis <> lag(tis) OVER w) OR COALESCE(bid <> lag(bid) OVER w, FALSE) THEN 1
                      ELSE 0 END AS chg FROM sq WINDOW w AS (PARTITION BY campaign_name ORDER BY start_date)),
scen AS (SELECT campaign_name, start_date,
                CAST(SUM(chg) OVER (PARTITION BY campaign_name ORDER BY start_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS scenario
         FROM sc),
eff AS (SELECT scen.campaign_name, scen.scenario, MIN(scen.start_date) AS first_date, MAX(scen.start_date) AS last_date, COUNT(*) AS days,
               SUM(cd.cost_of_campaign) AS cost, SUM(cd.marketing_campaign_revenue) AS revenue,
               CAST(SUM(cd.marketing_campaign_orders) AS BIGINT) AS orders
        FROM scen JOIN cd ON scen.campaign_name = cd.campaign_name AND scen.start_date = cd.start_date GROUP BY 1, 2),
ret AS (SELECT *, CASE WHEN cost <> 0 THEN revenue / cost END AS roas FROM eff)
SELECT *, cost / days - lag(cost / days) OVER w AS cost_per_day_change,
       revenue / days - lag(revenue / days) OVER w AS revenue_per_day_change, roas - lag(roas) OVER w AS roas_change
FROM ret WINDOW w AS (PARTITION BY campaign_name ORDER BY scenario)
