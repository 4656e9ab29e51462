-- Week in which each listing's latest stock runs out under the p90 forecast, and the units missing until new stock can arrive.
WITH latest AS (
  SELECT * FROM forecast_ordered
  WHERE start_date IS NOT NULL
  QUALIFY start_date = max(start_date) OVER (PARTITION BY asin)),
cells AS (
  SELECT asin, start_date, name, max(CASE WHEN cell IN ('—','UNKNOWN','') THEN NULL ELSE TRY_CAST(regexp_replace(cell, '[€%,]', '', 'g') AS DOUBLE) END) AS value
  FROM (UNPIVOT latest ON COLUMNS('^(available_inventory|open_purchase_order_quantity|overall_vendor_lead_time_in_days|week_\d\d_p90_forecast)$')
        INTO NAME name VALUE cell)
  GROUP BY ALL),
days AS (
  SELECT l.asin, l.start_date AS snapshot_date,
         any_value(c.value) FILTER (name = 'available_inventory') AS stock,
         any_value(c.value) FILTER (name = 'open_purchase_order_quantity') AS open_orders,
         any_value(c.value) FILTER (name = 'overall_vendor_lead_time_in_days') AS lead_days
  FROM (SELECT DISTINCT asin, start_date FROM latest) l LEFT JOIN cells c ON c.asin = l.asin
  GROUP BY ALL),
weeks AS (
  SELECT d.asin, w.week, sum(coalesce(c.value, 0)) OVER (PARTITION BY d.asin ORDER BY w.week) AS used
  FROM days d CROSS JOIN (SELECT unnest(range(1, 27)) AS week) w
  LEFT JOIN cells c ON c.asin = d.asin AND c.name = printf('week_%02d_p90_forecast', w.week))
SELECT d.*, (SELECT min(week)::INTEGER FROM weeks w WHERE w.asin = d.asin AND w.used > d.stock) AS runout_week,
       CASE WHEN stock IS NOT NULL AND lead_days IS NOT NULL THEN greatest(
         coalesce((SELECT max(used) FROM weeks w WHERE w.asin = d.asin AND w.week <= ceil(d.lead_days / 7)), 0)
         - stock - coalesce(open_orders, 0), 0) END AS units_short
FROM days d
