-- Per series: mean mart revenue per row and per trading day.
WITH mart AS (
{{mart of receipt_lines}}
),
trend AS (
  SELECT store_id, product_category, COUNT(*) AS mart_rows, COUNT(total_revenue) AS revenue_rows,
         COUNT(DISTINCT CASE WHEN total_revenue IS NOT NULL THEN COALESCE(CAST(transaction_date AS VARCHAR), 'null') END) AS trading_days,
         SUM(total_revenue) AS revenue_sum
  FROM mart GROUP BY 1, 2
)
SELECT store_id, product_category, CAST(mart_rows AS BIGINT) AS mart_rows,
       CAST(revenue_rows AS BIGINT) AS revenue_rows, CAST(trading_days AS BIGINT) AS trading_days,
       CAST(revenue_sum AS DOUBLE) AS revenue_sum,
       CASE WHEN revenue_rows > 0 THEN CAST(revenue_sum AS DOUBLE) / revenue_rows END AS baseline_row,
       CASE WHEN trading_days > 0 THEN CAST(revenue_sum AS DOUBLE) / trading_days END AS baseline_day
FROM trend
