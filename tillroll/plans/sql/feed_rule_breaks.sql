-- One row per staging line and feed rule it breaks.
WITH flagged AS (
  SELECT r.*,
    [CASE WHEN r.quantity IS NULL OR r.quantity < 1 OR r.quantity > 5 THEN 'quantity' END,
     CASE WHEN r."timestamp" IS NULL OR hour(r."timestamp") < 8 OR hour(r."timestamp") > 22 THEN 'hour' END,
     CASE WHEN r.quantity IS NULL OR r.price_per_item IS NULL OR r.total_amount IS NULL
            OR r.total_amount <> r.quantity * r.price_per_item THEN 'amount' END,
     CASE WHEN NOT EXISTS (SELECT 1 FROM store_dim s WHERE s.store_id = r.store_id) THEN 'store' END,
     CASE WHEN NOT EXISTS (SELECT 1 FROM product_dim p WHERE p.product_id = r.product_id) THEN 'product' END,
     CASE WHEN r.payment_method IS NULL OR r.payment_method NOT IN ('card', 'cash', 'transfer') THEN 'payment' END
    ] AS rules
  FROM receipt_lines r
)
SELECT transaction_id, "timestamp", store_id, product_id, quantity, price_per_item, total_amount,
       payment_method, ingested_at, rule
FROM (SELECT *, unnest(rules) AS rule FROM flagged) WHERE rule IS NOT NULL
