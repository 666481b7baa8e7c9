-- Both no-noise baselines, forecast at weekly run dates from 2025-01-08 to
-- 2025-12-24 and scored against the seven days after each run date.
WITH mart AS (
{{mart of receipt_lines}}
), runs AS (
  SELECT CAST(r AS DATE) AS run_date
  FROM generate_series(TIMESTAMP '2025-01-08', TIMESTAMP '2025-12-24', INTERVAL 7 DAY) t(r)
), history AS (
  SELECT r.run_date, m.store_id, m.product_category, SUM(m.total_revenue) AS revenue_sum,
         COUNT(m.total_revenue) AS revenue_rows,
         COUNT(DISTINCT CASE WHEN m.total_revenue IS NOT NULL THEN m.transaction_date END) AS trading_days
  FROM runs r JOIN mart m ON m.transaction_date < r.run_date
  GROUP BY 1, 2, 3 HAVING COUNT(m.total_revenue) > 0
), actual AS (
  SELECT r.run_date, m.store_id, m.product_category, SUM(m.total_revenue) AS actual_total
  FROM runs r JOIN mart m
    ON m.transaction_date > r.run_date AND m.transaction_date <= r.run_date + INTERVAL 7 DAY
  GROUP BY 1, 2, 3
), scored AS (
  SELECT h.run_date, b.basis,
         7 * (CAST(h.revenue_sum AS DOUBLE)
              / CASE WHEN b.basis = 'mart_row' THEN h.revenue_rows ELSE h.trading_days END) AS forecast_total,
         CAST(COALESCE(a.actual_total, 0) AS DOUBLE) AS actual_total
  FROM history h
  CROSS JOIN (VALUES ('mart_row'), ('day')) b(basis)
  LEFT JOIN actual a
    ON a.run_date = h.run_date AND a.store_id IS NOT DISTINCT FROM h.store_id
   AND a.product_category IS NOT DISTINCT FROM h.product_category
)
SELECT run_date, basis, COUNT(*) AS series, SUM(forecast_total) AS forecast_total,
       SUM(actual_total) AS actual_total, AVG(ABS(forecast_total - actual_total)) AS mae,
       CASE WHEN SUM(actual_total) <> 0
            THEN SUM(ABS(forecast_total - actual_total)) / SUM(actual_total) END AS wape,
       CASE WHEN SUM(actual_total) <> 0
            THEN (SUM(forecast_total) - SUM(actual_total)) / SUM(actual_total) END AS bias
FROM scored GROUP BY 1, 2
