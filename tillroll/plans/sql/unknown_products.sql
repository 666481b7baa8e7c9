-- Sold product ids missing from the product dimension.
SELECT r.product_id, CAST(COUNT(*) AS BIGINT) AS lines, SUM(r.total_amount) AS revenue,
       MIN(r."timestamp") AS first_sold, MAX(r."timestamp") AS last_sold,
       COALESCE(BOOL_OR(o.product_id IS NOT NULL), FALSE) AS offered
FROM receipt_lines r
LEFT JOIN (SELECT DISTINCT product_id FROM product_offers) o ON r.product_id = o.product_id
WHERE NOT EXISTS (SELECT 1 FROM product_dim p WHERE p.product_id = r.product_id)
GROUP BY 1
