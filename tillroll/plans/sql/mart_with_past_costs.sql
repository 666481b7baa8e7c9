-- The mart with the product version in force on the sale date; of several, the last to start.
WITH dated AS (
SELECT *, CAST("timestamp" AS DATE) AS day FROM receipt_lines
), costed AS (
SELECT d.*, v.category, d.quantity * v.cost_price AS cost
FROM dated d, LATERAL (SELECT category, cost_price FROM product_versions p
                       WHERE p.product_id = d.product_id AND valid_from <= d.day
                         AND COALESCE(valid_to > d.day, TRUE)
                       ORDER BY valid_from DESC LIMIT 1) v
)
SELECT day AS transaction_date, store_id, category AS product_category, payment_method,
       CAST(SUM(quantity) AS BIGINT) AS total_qty_sold, SUM(total_amount) AS total_revenue,
       SUM(cost) AS total_cost, SUM(total_amount) - SUM(cost) AS net_profit
FROM costed GROUP BY ALL
