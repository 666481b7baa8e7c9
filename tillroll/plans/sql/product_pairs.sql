-- Pairs of products on at least one in a thousand receipts.
WITH items AS (
SELECT DISTINCT HASH(CAST("timestamp" AS DATE), store_id, transaction_id) AS receipt, product_id
FROM receipt_lines WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
), total AS (
SELECT COUNT(DISTINCT receipt) AS n FROM items
), singles AS (
SELECT product_id, COUNT(*) AS receipts FROM items GROUP BY ALL
), pairs AS (
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS receipts_both
FROM items a JOIN items b ON a.receipt = b.receipt AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, receipts_both, a.receipts AS receipts_a, b.receipts AS receipts_b,
       receipts_both / n AS support, (receipts_both / n) / ((a.receipts / n) * (b.receipts / n)) AS lift
FROM pairs JOIN singles a ON product_a = a.product_id JOIN singles b ON product_b = b.product_id, total
WHERE receipts_both * 1000 >= n
