-- Every series crossed with the seven days after 2026-01-01, baseline without noise.
WITH mart AS (
{{mart of receipt_lines}}
),
trend AS (
  SELECT store_id, product_category, COUNT(*) AS mart_rows, COUNT(total_revenue) AS revenue_rows,
         COUNT(DISTINCT CASE WHEN total_revenue IS NOT NULL THEN COALESCE(CAST(transaction_date AS VARCHAR), 'null') END) AS trading_days,
         SUM(total_revenue) AS revenue_sum
  FROM mart GROUP BY 1, 2
)
SELECT store_id, product_category, CAST(d AS INTEGER) AS day_offset,
       CAST(DATE '2026-01-01' + CAST(d AS INTEGER) AS DATE) AS forecast_date,
       CASE WHEN revenue_rows > 0 THEN CAST(revenue_sum AS DOUBLE) / revenue_rows END AS baseline
FROM trend, range(1, 8) t(d)
