-- Lines sold on 2025-12-30, stamped with the load time.
SELECT transaction_id, "timestamp", store_id, product_id, quantity, price_per_item,
       total_amount, payment_method, TIMESTAMP '2025-12-31 02:00:00' AS ingested_at
FROM receipt_lines
WHERE "timestamp" >= TIMESTAMP '2025-12-30 00:00:00' AND "timestamp" < TIMESTAMP '2025-12-31 00:00:00'
