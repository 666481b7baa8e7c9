-- Per series and week: the 10% and 90% quantiles and the mean of its earlier weeks' revenue.
WITH weekly AS (
  SELECT store_id, product_category, CAST(date_trunc('week', transaction_date) AS DATE) AS week_start,
         SUM(total_revenue) AS revenue
  FROM ({{mart of receipt_lines}})
  WHERE store_id IS NOT NULL AND product_category IS NOT NULL AND total_revenue IS NOT NULL
    AND transaction_date BETWEEN '2025-01-06' AND '2025-12-28'
  GROUP BY ALL
), weeks AS (
  SELECT CAST(unnest(generate_series(DATE '2025-01-06', DATE '2025-12-22', INTERVAL 7 DAY)) AS DATE) AS week_start
), filled AS (
  SELECT store_id, product_category, week_start, COALESCE(revenue, 0) AS revenue, revenue IS NOT NULL AS sold
  FROM (SELECT DISTINCT store_id, product_category FROM weekly) CROSS JOIN weeks
  LEFT JOIN weekly USING (store_id, product_category, week_start)
)
SELECT now.week_start, now.store_id, now.product_category, quantile_cont(CAST(past.revenue AS DOUBLE), 0.1) AS low,
       quantile_cont(CAST(past.revenue AS DOUBLE), 0.9) AS high,
       CAST(SUM(past.revenue) AS DOUBLE) / COUNT(*) AS mean_weekly, CAST(now.revenue AS DOUBLE) AS actual
FROM filled now JOIN filled past
  ON now.store_id = past.store_id AND now.product_category = past.product_category AND past.week_start < now.week_start
WHERE now.week_start >= '2025-07-07'
GROUP BY now.week_start, now.store_id, now.product_category, now.revenue HAVING bool_or(past.sold)
