-- Rows breaking each declared key, length and range rule.
SELECT 'receipt_lines' AS table_name, 'transaction_id' AS column_name, 'too_long' AS rule, CAST(COUNT(*) FILTER (WHERE length(transaction_id) > 50) AS BIGINT) AS violations FROM receipt_lines
UNION ALL
SELECT 'receipt_lines' AS table_name, 'store_id' AS column_name, 'too_long' AS rule, CAST(COUNT(*) FILTER (WHERE length(store_id) > 20) AS BIGINT) AS violations FROM receipt_lines
UNION ALL
SELECT 'receipt_lines' AS table_name, 'product_id' AS column_name, 'too_long' AS rule, CAST(COUNT(*) FILTER (WHERE length(product_id) > 20) AS BIGINT) AS violations FROM receipt_lines
UNION ALL
SELECT 'receipt_lines' AS table_name, 'payment_method' AS column_name, 'too_long' AS rule, CAST(COUNT(*) FILTER (WHERE length(payment_method) > 20) AS BIGINT) AS violations FROM receipt_lines
UNION ALL
SELECT 'product_dim' AS table_name, 'product_id' AS column_name, 'too_long' AS rule, CAST(COUNT(*) FILTER (WHERE length(product_id) > 20) AS BIGINT) AS violations FROM product_dim
UNION ALL
SELECT 'product_dim' AS table_name, 'product_name' AS column_name, 'too_long' AS rule, CAST(COUNT(*) FILTER (WHERE length(product_name) > 100) AS BIGINT) AS violations FROM product_dim
UNION ALL
SELECT 'product_dim' AS table_name, 'category' AS column_name, 'too_long' AS rule, CAST(COUNT(*) FILTER (WHERE length(category) > 50) AS BIGINT) AS violations FROM product_dim
UNION ALL
SELECT 'store_dim' AS table_name, 'store_id' AS column_name, 'too_long' AS rule, CAST(COUNT(*) FILTER (WHERE length(store_id) > 20) AS BIGINT) AS violations FROM store_dim
UNION ALL
SELECT 'store_dim' AS table_name, 'store_name' AS column_name, 'too_long' AS rule, CAST(COUNT(*) FILTER (WHERE length(store_name) > 100) AS BIGINT) AS violations FROM store_dim
UNION ALL
SELECT 'store_dim' AS table_name, 'city' AS column_name, 'too_long' AS rule, CAST(COUNT(*) FILTER (WHERE length(city) > 50) AS BIGINT) AS violations FROM store_dim
UNION ALL
SELECT 'store_dim' AS table_name, 'store_type' AS column_name, 'too_long' AS rule, CAST(COUNT(*) FILTER (WHERE length(store_type) > 20) AS BIGINT) AS violations FROM store_dim
UNION ALL
SELECT 'receipt_lines', 'price_per_item', 'overflow', CAST(COUNT(*) FILTER (WHERE abs(price_per_item) >= 100000000) AS BIGINT) FROM receipt_lines
UNION ALL
SELECT 'receipt_lines', 'total_amount', 'overflow', CAST(COUNT(*) FILTER (WHERE abs(total_amount) >= 100000000) AS BIGINT) FROM receipt_lines
UNION ALL
SELECT 'product_dim', 'cost_price', 'overflow', CAST(COUNT(*) FILTER (WHERE abs(cost_price) >= 100000000) AS BIGINT) FROM product_dim
UNION ALL
SELECT 'product_dim', 'product_id', 'null_key', CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) FROM product_dim
UNION ALL
SELECT 'product_dim', 'product_id', 'repeated_key', CAST(COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS BIGINT)
FROM (SELECT product_id, COUNT(*) AS n FROM product_dim WHERE product_id IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'store_dim', 'store_id', 'null_key', CAST(COUNT(*) FILTER (WHERE store_id IS NULL) AS BIGINT) FROM store_dim
UNION ALL
SELECT 'store_dim', 'store_id', 'repeated_key', CAST(COALESCE(SUM(n) FILTER (WHERE n > 1), 0) AS BIGINT)
FROM (SELECT store_id, COUNT(*) AS n FROM store_dim WHERE store_id IS NOT NULL GROUP BY 1)
