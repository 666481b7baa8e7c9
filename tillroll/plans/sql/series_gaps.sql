-- Days without mart rows inside each series' active range.
WITH mart AS (
{{mart of receipt_lines}}
),
days AS (
  SELECT DISTINCT store_id, product_category, transaction_date FROM mart WHERE transaction_date IS NOT NULL
), gaps AS (
  SELECT store_id, product_category, transaction_date,
         COALESCE(transaction_date - LAG(transaction_date) OVER (
           PARTITION BY store_id, product_category ORDER BY transaction_date) - 1, 0) AS gap
  FROM days
)
SELECT store_id, product_category, MIN(transaction_date) AS first_date, MAX(transaction_date) AS last_date,
       CAST(COUNT(*) AS BIGINT) AS sale_days, CAST(SUM(gap) AS BIGINT) AS gap_days,
       CAST(MAX(gap) AS BIGINT) AS longest_gap
FROM gaps GROUP BY 1, 2
