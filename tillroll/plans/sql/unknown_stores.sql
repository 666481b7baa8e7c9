-- Store ids on lines missing from the store dimension.
SELECT store_id, CAST(COUNT(*) AS BIGINT) AS lines, SUM(total_amount) AS revenue,
       MIN("timestamp") AS first_sold, MAX("timestamp") AS last_sold
FROM receipt_lines r
WHERE NOT EXISTS (SELECT 1 FROM store_dim s WHERE s.store_id = r.store_id)
GROUP BY 1
