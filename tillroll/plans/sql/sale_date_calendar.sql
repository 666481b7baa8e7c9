-- Per sale date: weekday, weekend flag, receipts, lines and revenue.
SELECT sale_date, CAST(isodow(sale_date) AS INTEGER) AS weekday, isodow(sale_date) >= 6 AS is_weekend,
       CAST(COUNT(*) AS BIGINT) AS receipts, CAST(SUM(n) AS BIGINT) AS lines, SUM(revenue) AS revenue
FROM (
  SELECT CAST("timestamp" AS DATE) AS sale_date, store_id, transaction_id, COUNT(*) AS n,
         SUM(total_amount) AS revenue
  FROM receipt_lines WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3
) GROUP BY 1
