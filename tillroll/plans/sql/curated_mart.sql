-- The mart over deduplicated lines, with store attributes and margin.
WITH lines AS (
SELECT transaction_id, "timestamp", store_id, product_id, quantity, price_per_item, total_amount,
       payment_method, MIN(ingested_at) AS ingested_at
FROM receipt_lines
GROUP BY ALL
), mart AS (
{{mart of lines}}
)
SELECT m.*, s.store_name, s.city, s.store_type,
       CASE WHEN m.total_revenue <> 0 THEN CAST(m.net_profit AS DOUBLE) / CAST(m.total_revenue AS DOUBLE) END AS margin
FROM mart m LEFT JOIN store_dim s ON m.store_id = s.store_id
