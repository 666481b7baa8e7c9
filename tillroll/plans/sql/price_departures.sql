-- Per listed product: lines, off-price lines and the charged price range.
SELECT l.product_id, l.price_per_item AS list_price, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE r.price_per_item IS NOT NULL AND r.price_per_item <> l.price_per_item) AS BIGINT) AS off_price_lines,
       MIN(r.price_per_item) AS min_charged, MAX(r.price_per_item) AS max_charged
FROM receipt_lines r JOIN price_list l ON r.product_id = l.product_id
GROUP BY 1, 2
