-- Mean receipts per trading day on weekdays and weekends, and the uplift.
WITH days AS (
SELECT sale_date, CAST(isodow(sale_date) AS INTEGER) AS weekday, isodow(sale_date) >= 6 AS is_weekend,
       CAST(COUNT(*) AS BIGINT) AS receipts, CAST(SUM(n) AS BIGINT) AS lines, SUM(revenue) AS revenue
FROM (
  SELECT CAST("timestamp" AS DATE) AS sale_date, store_id, transaction_id, COUNT(*) AS n,
         SUM(total_amount) AS revenue
  FROM receipt_lines WHERE "timestamp" IS NOT NULL GROUP BY 1, 2, 3
) GROUP BY 1
), t AS (
  SELECT COUNT(*) FILTER (WHERE NOT is_weekend) AS wd_days, SUM(receipts) FILTER (WHERE NOT is_weekend) AS wd_r,
         COUNT(*) FILTER (WHERE is_weekend) AS we_days, SUM(receipts) FILTER (WHERE is_weekend) AS we_r
  FROM days
), r AS (
  SELECT *, CASE WHEN wd_days > 0 THEN CAST(wd_r AS DOUBLE) / wd_days END AS wd_rate,
            CASE WHEN we_days > 0 THEN CAST(we_r AS DOUBLE) / we_days END AS we_rate
  FROM t
)
SELECT 'weekday' AS day_type, CAST(wd_days AS BIGINT) AS days, CAST(COALESCE(wd_r, 0) AS BIGINT) AS receipts,
       wd_rate AS receipts_per_day, we_rate / wd_rate - 1 AS uplift FROM r
UNION ALL
SELECT 'weekend', CAST(we_days AS BIGINT), CAST(COALESCE(we_r, 0) AS BIGINT), we_rate, we_rate / wd_rate - 1 FROM r
