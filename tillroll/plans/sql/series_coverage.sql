-- Every series with its date range, rows, trading days and payment labels.
WITH mart AS (
{{mart of receipt_lines}}
)
SELECT store_id, product_category, MIN(transaction_date) AS first_date, MAX(transaction_date) AS last_date,
       CAST(COUNT(*) AS BIGINT) AS mart_rows, CAST(COUNT(DISTINCT transaction_date) AS BIGINT) AS trading_days,
       CAST(COUNT(DISTINCT payment_method) AS BIGINT) AS payment_methods
FROM mart GROUP BY 1, 2
