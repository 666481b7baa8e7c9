-- Feed revenue, mart revenue and what the product join drops, per sale date.
WITH mart AS (
{{mart of receipt_lines}}
), m AS (SELECT transaction_date, SUM(total_revenue) AS mart_revenue FROM mart GROUP BY 1),
f AS (
  SELECT CAST(r."timestamp" AS DATE) AS sale_date, COUNT(*) AS input_lines,
         SUM(COALESCE(r.total_amount, 0)) AS input_revenue,
         COUNT(*) FILTER (WHERE p.product_id IS NULL) AS dropped_lines,
         SUM(CASE WHEN p.product_id IS NULL THEN COALESCE(r.total_amount, 0) ELSE 0 END) AS dropped_revenue
  FROM receipt_lines r LEFT JOIN (SELECT DISTINCT product_id FROM product_dim) p ON r.product_id = p.product_id
  GROUP BY 1
)
SELECT f.sale_date, CAST(f.input_lines AS BIGINT) AS input_lines, f.input_revenue,
       COALESCE(m.mart_revenue, 0) AS mart_revenue, CAST(f.dropped_lines AS BIGINT) AS dropped_lines,
       f.dropped_revenue
FROM f LEFT JOIN m ON f.sale_date IS NOT DISTINCT FROM m.transaction_date
