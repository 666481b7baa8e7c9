-- Receipt lines in the mart's staging shape.
SELECT transaction_id, CAST("timestamp" AS DATE) AS transaction_date, store_id, product_id,
       quantity, price_per_item, total_amount, payment_method
FROM receipt_lines
