-- Per load date: lines and lines repeating a copy loaded earlier.
WITH numbered AS (
  SELECT CAST(ingested_at AS DATE) AS ingest_date,
         ROW_NUMBER() OVER (PARTITION BY transaction_id, "timestamp", store_id, product_id, quantity,
                                         price_per_item, total_amount, payment_method
                            ORDER BY ingested_at NULLS FIRST) AS copy_no
  FROM receipt_lines
)
SELECT ingest_date, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE copy_no > 1) AS BIGINT) AS repeated_lines
FROM numbered GROUP BY 1
