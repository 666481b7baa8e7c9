-- Monthly totals and trading days per store.
WITH mart AS (
{{mart of receipt_lines}}
)
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, store_id,
       CAST(SUM(total_qty_sold) AS BIGINT) AS units, CAST(SUM(total_revenue) AS DOUBLE) AS revenue,
       CAST(SUM(total_cost) AS DOUBLE) AS cost, CAST(SUM(net_profit) AS DOUBLE) AS profit,
       CAST(COUNT(DISTINCT transaction_date) AS BIGINT) AS trading_days
FROM mart GROUP BY 1, 2
