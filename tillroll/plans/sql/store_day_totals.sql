-- Daily totals per store over categories and payment methods.
WITH mart AS (
{{mart of receipt_lines}}
)
SELECT transaction_date, store_id, CAST(SUM(total_qty_sold) AS BIGINT) AS units,
       CAST(SUM(total_revenue) AS DOUBLE) AS revenue, CAST(SUM(total_cost) AS DOUBLE) AS cost,
       CAST(SUM(net_profit) AS DOUBLE) AS profit
FROM mart GROUP BY 1, 2
