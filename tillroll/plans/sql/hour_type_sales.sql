-- Lines, receipts and revenue per store type and hour of day.
SELECT store_type, hour, CAST(SUM(n) AS BIGINT) AS lines, CAST(COUNT(*) AS BIGINT) AS receipts,
       SUM(revenue) AS revenue
FROM (
  SELECT s.store_type, CAST(hour(r."timestamp") AS INTEGER) AS hour, CAST(r."timestamp" AS DATE) AS d,
         r.store_id, r.transaction_id, COUNT(*) AS n, SUM(r.total_amount) AS revenue
  FROM receipt_lines r LEFT JOIN store_dim s ON r.store_id = s.store_id
  WHERE r."timestamp" IS NOT NULL GROUP BY 1, 2, 3, 4, 5
) GROUP BY 1, 2
