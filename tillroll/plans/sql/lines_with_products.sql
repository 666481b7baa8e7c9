-- Lines of known products with category and unit cost.
SELECT r.transaction_id, r."timestamp", r.store_id, r.product_id, r.quantity, r.price_per_item,
       r.total_amount, r.payment_method, r.ingested_at, p.category AS product_category, p.cost_price
FROM receipt_lines r JOIN product_dim p ON r.product_id = p.product_id
