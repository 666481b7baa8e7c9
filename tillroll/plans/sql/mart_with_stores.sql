-- The mart with store name, city and type.
WITH mart AS (
{{mart of receipt_lines}}
)
SELECT m.*, s.store_name, s.city, s.store_type FROM mart m LEFT JOIN store_dim s ON m.store_id = s.store_id
