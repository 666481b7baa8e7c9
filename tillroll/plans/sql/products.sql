-- The product dimension as stored.
SELECT product_id, product_name, category, cost_price FROM product_dim
