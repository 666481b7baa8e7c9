-- Monthly revenue, profit and selling stores per city and store type.
WITH mart AS (
{{mart of receipt_lines}}
),
mart_stores AS (
  SELECT m.*, s.city, s.store_type, s.store_name FROM mart m LEFT JOIN store_dim s ON m.store_id = s.store_id
)
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, city, store_type,
       CAST(COUNT(DISTINCT store_id) AS BIGINT) AS stores, CAST(SUM(total_revenue) AS DOUBLE) AS revenue,
       CAST(SUM(net_profit) AS DOUBLE) AS profit
FROM mart_stores GROUP BY 1, 2, 3
