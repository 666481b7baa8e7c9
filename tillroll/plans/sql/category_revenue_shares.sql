-- Each category's share of its store's monthly revenue.
WITH mart AS (
{{mart of receipt_lines}}
), per AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, store_id, product_category,
         SUM(total_revenue) AS revenue
  FROM mart GROUP BY 1, 2, 3
)
SELECT month, store_id, product_category, CAST(revenue AS DOUBLE) AS revenue,
       CAST(SUM(revenue) OVER (PARTITION BY month, store_id) AS DOUBLE) AS store_revenue,
       CASE WHEN SUM(revenue) OVER (PARTITION BY month, store_id) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY month, store_id) AS DOUBLE) END AS share
FROM per
