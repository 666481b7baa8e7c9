-- Mart totals for each mart key alone and the grand total.
WITH mart AS (
{{mart of receipt_lines}}
)
SELECT 'transaction_date' AS "grouping", CAST(strftime(transaction_date, '%Y-%m-%d') AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(SUM(total_qty_sold) AS BIGINT) AS units, CAST(SUM(total_revenue) AS DOUBLE) AS revenue,
       CAST(SUM(total_cost) AS DOUBLE) AS cost, CAST(SUM(net_profit) AS DOUBLE) AS profit
FROM mart GROUP BY transaction_date
UNION ALL
SELECT 'store_id' AS "grouping", CAST(store_id AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(SUM(total_qty_sold) AS BIGINT) AS units, CAST(SUM(total_revenue) AS DOUBLE) AS revenue,
       CAST(SUM(total_cost) AS DOUBLE) AS cost, CAST(SUM(net_profit) AS DOUBLE) AS profit
FROM mart GROUP BY store_id
UNION ALL
SELECT 'product_category' AS "grouping", CAST(product_category AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(SUM(total_qty_sold) AS BIGINT) AS units, CAST(SUM(total_revenue) AS DOUBLE) AS revenue,
       CAST(SUM(total_cost) AS DOUBLE) AS cost, CAST(SUM(net_profit) AS DOUBLE) AS profit
FROM mart GROUP BY product_category
UNION ALL
SELECT 'payment_method' AS "grouping", CAST(payment_method AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(SUM(total_qty_sold) AS BIGINT) AS units, CAST(SUM(total_revenue) AS DOUBLE) AS revenue,
       CAST(SUM(total_cost) AS DOUBLE) AS cost, CAST(SUM(net_profit) AS DOUBLE) AS profit
FROM mart GROUP BY payment_method
UNION ALL
SELECT 'total' AS "grouping", CAST(NULL AS VARCHAR) AS value, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(SUM(total_qty_sold) AS BIGINT) AS units, CAST(SUM(total_revenue) AS DOUBLE) AS revenue,
       CAST(SUM(total_cost) AS DOUBLE) AS cost, CAST(SUM(net_profit) AS DOUBLE) AS profit
FROM mart
