-- Lines and revenue per load date and days between sale and load.
SELECT CAST(ingested_at AS DATE) AS ingest_date,
       CAST(CAST(ingested_at AS DATE) - CAST("timestamp" AS DATE) AS INTEGER) AS days_late,
       CAST(COUNT(*) AS BIGINT) AS lines, SUM(total_amount) AS revenue
FROM receipt_lines WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
