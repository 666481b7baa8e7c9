-- One row per distinct business value with its earliest load time.
SELECT transaction_id, "timestamp", store_id, product_id, quantity, price_per_item, total_amount,
       payment_method, MIN(ingested_at) AS ingested_at
FROM receipt_lines
GROUP BY ALL
