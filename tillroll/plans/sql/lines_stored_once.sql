-- Each line once, with its earliest load time in the part that brought it in: before December, or later.
SELECT transaction_id, "timestamp", store_id, product_id, quantity, price_per_item, total_amount, payment_method,
       CASE WHEN bool_or(early) THEN MIN(ingested_at) FILTER (early) ELSE MIN(ingested_at) END AS ingested_at
FROM (SELECT *, COALESCE(ingested_at < '2025-12-01', TRUE) AS early FROM receipt_lines)
GROUP BY ALL
