-- What a year of daily runs leaves stored: for each date the last covering run's mean revenue,
-- in whole cents, and the stamp of the first run that had one.
WITH mart AS (
{{mart of receipt_lines}}
), sold AS (
SELECT * FROM mart WHERE total_revenue IS NOT NULL AND store_id IS NOT NULL AND product_category IS NOT NULL
                     AND transaction_date IS NOT NULL
), series AS (
SELECT store_id, product_category, MIN(transaction_date) AS first_day FROM sold GROUP BY ALL
), covered AS (
SELECT store_id, product_category, CAST(day AS DATE) AS forecast_date,
       LEAST(CAST(day AS DATE) - 1, DATE '2026-01-01') AS last_run,
       GREATEST(CAST(day AS DATE) - 7, first_day + 1, DATE '2025-01-02') AS first_run
FROM series, generate_series(DATE '2025-01-03', DATE '2026-01-08', INTERVAL 1 DAY) AS days(day)
), summed AS (
SELECT c.*, SUM(CAST(total_revenue * 100 AS HUGEINT)) AS cents, COUNT(*) AS n
FROM covered c JOIN sold s ON c.store_id = s.store_id AND c.product_category = s.product_category
                          AND s.transaction_date < last_run
WHERE first_run <= last_run GROUP BY ALL
)
SELECT forecast_date, store_id, product_category,
       SIGN(cents) * ((2 * ABS(cents) + n) // (2 * n)) / 100 AS predicted_revenue,
       first_run + INTERVAL 6 HOUR AS created_at
FROM summed
