-- Items with more refunded than sold. Repeated lines count once.
WITH items AS (
SELECT transaction_id, store_id, product_id, COUNT(*) AS refunds,
       COALESCE(-SUM(quantity), 0) AS units_refunded, COALESCE(-SUM(total_amount), 0) AS amount_refunded
FROM (SELECT DISTINCT ON (refund_id) * FROM refunds) GROUP BY ALL
), sales AS (
SELECT transaction_id, store_id, product_id, COUNT(*) AS lines, COALESCE(SUM(quantity), 0) AS units,
       COALESCE(SUM(total_amount), 0) AS amount
FROM (SELECT DISTINCT * EXCLUDE (ingested_at) FROM receipt_lines) GROUP BY ALL
)
SELECT i.transaction_id, i.store_id, i.product_id, refunds, COALESCE(units, 0) AS units_sold, units_refunded,
       COALESCE(amount, 0) AS amount_sold, amount_refunded,
       CASE WHEN lines IS NULL THEN 'no_sale' WHEN units_refunded > units THEN 'over_units'
            ELSE 'over_amount' END AS reason
FROM items i LEFT JOIN sales s
  ON i.transaction_id = s.transaction_id AND i.store_id = s.store_id AND i.product_id = s.product_id
WHERE lines IS NULL OR units_refunded > units OR amount_refunded > amount
