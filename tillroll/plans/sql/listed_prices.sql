-- Lines priced from the price list.
SELECT r.transaction_id, r."timestamp", r.store_id, r.product_id, r.quantity,
       l.price_per_item AS list_price, r.quantity * l.price_per_item AS list_amount
FROM receipt_lines r LEFT JOIN price_list l ON r.product_id = l.product_id
