-- Seven-day and expanding mean mart revenue per series and date.
WITH mart AS (
{{mart of receipt_lines}}
)
SELECT a.store_id, a.product_category, a.transaction_date,
       CAST(SUM(b.total_revenue) FILTER (WHERE b.transaction_date > a.transaction_date - 7) AS DOUBLE)
         / NULLIF(COUNT(b.total_revenue) FILTER (WHERE b.transaction_date > a.transaction_date - 7), 0) AS ma_7,
       CAST(SUM(b.total_revenue) AS DOUBLE) / NULLIF(COUNT(b.total_revenue), 0) AS expanding
FROM (SELECT DISTINCT store_id, product_category, transaction_date FROM mart WHERE transaction_date IS NOT NULL) a
JOIN mart b ON a.store_id IS NOT DISTINCT FROM b.store_id
           AND a.product_category IS NOT DISTINCT FROM b.product_category
           AND b.transaction_date <= a.transaction_date
GROUP BY 1, 2, 3
