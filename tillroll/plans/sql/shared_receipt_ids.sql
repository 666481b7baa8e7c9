-- Receipt ids used by more than one store on one sale date.
SELECT CAST("timestamp" AS DATE) AS sale_date, transaction_id,
       CAST(COUNT(DISTINCT store_id) AS BIGINT) AS stores, CAST(COUNT(*) AS BIGINT) AS lines
FROM receipt_lines WHERE "timestamp" IS NOT NULL AND transaction_id IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(DISTINCT store_id) > 1
