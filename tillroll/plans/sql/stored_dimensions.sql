-- Both dimensions in one listing, as seeded.
SELECT 'store' AS dimension, store_id AS id, store_name AS name, CAST(NULL AS VARCHAR) AS category,
       CAST(NULL AS DECIMAL(10,2)) AS cost_price, city, store_type
FROM store_dim
UNION ALL
SELECT 'product', product_id, product_name, category, cost_price, NULL, NULL
FROM product_dim
