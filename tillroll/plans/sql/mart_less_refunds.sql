-- The mart over lines and refunds together, each refund dated like the earliest line it gives back.
WITH given_back AS (
SELECT r.*, (SELECT MIN("timestamp") FROM receipt_lines l
             WHERE l.transaction_id = r.transaction_id AND l.store_id = r.store_id
               AND l.product_id = r.product_id) AS "timestamp"
FROM (SELECT DISTINCT ON (refund_id) * FROM refunds) r
WHERE EXISTS (SELECT 1 FROM receipt_lines l
              WHERE l.transaction_id = r.transaction_id AND l.store_id = r.store_id
                AND l.product_id = r.product_id)
), both_ways AS (
SELECT "timestamp", store_id, product_id, payment_method, quantity, total_amount FROM receipt_lines
UNION ALL
SELECT "timestamp", store_id, product_id, payment_method, quantity, total_amount FROM given_back
), mart AS (
{{mart of both_ways}}
), refunded AS (
SELECT CAST("timestamp" AS DATE) AS day, store_id, category, payment_method, SUM(total_amount) AS amount
FROM given_back JOIN product_dim USING (product_id) GROUP BY ALL
)
SELECT mart.*, refunded.amount AS refunded_amount
FROM mart LEFT JOIN refunded
  ON transaction_date IS NOT DISTINCT FROM day AND mart.store_id IS NOT DISTINCT FROM refunded.store_id
 AND product_category IS NOT DISTINCT FROM category
 AND mart.payment_method IS NOT DISTINCT FROM refunded.payment_method
