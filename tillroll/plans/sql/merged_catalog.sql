-- The product dimension plus each new product's lowest-numbered offer.
SELECT product_id, product_name, category, cost_price FROM product_dim
UNION ALL
SELECT product_id, arg_min(product_name, offer_id), arg_min(category, offer_id), arg_min(cost_price, offer_id)
FROM product_offers o
WHERE NOT EXISTS (SELECT 1 FROM product_dim p WHERE p.product_id = o.product_id)
GROUP BY 1
