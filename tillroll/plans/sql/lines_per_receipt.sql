-- Receipts by number of lines.
WITH receipts AS (
SELECT CAST("timestamp" AS DATE) AS sale_date, store_id, transaction_id,
       CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
       SUM(total_amount) AS amount, MIN("timestamp") AS first_sold_at, MAX("timestamp") AS last_sold_at,
       CAST(COUNT(DISTINCT payment_method) AS BIGINT) AS payment_methods
FROM receipt_lines GROUP BY 1, 2, 3
)
SELECT lines, CAST(COUNT(*) AS BIGINT) AS receipts,
       CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS share, CAST(SUM(amount) AS DOUBLE) AS amount
FROM receipts GROUP BY 1
