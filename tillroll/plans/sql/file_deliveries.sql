-- Deliveries, rows and lateness per landing file.
WITH d AS (
  SELECT drop_file, arrived_at, COUNT(*) AS n FROM line_drops GROUP BY 1, 2
), f AS (
  SELECT drop_file, COUNT(*) AS deliveries, MIN(arrived_at) AS first_arrival, MAX(arrived_at) AS last_arrival,
         arg_min(n, arrived_at) AS rows_first, SUM(n) AS rows_total
  FROM d GROUP BY 1
), p AS (
  SELECT *, regexp_matches(drop_file, '^landing/[^/]+/[^/]+/[^/]+\.csv$') AS shaped,
         regexp_extract(drop_file, '^landing/([^/]+)/', 1) AS date_text,
         regexp_extract(drop_file, '^landing/[^/]+/([^/]+)/', 1) AS store_text
  FROM f
), s AS (
  SELECT *, CASE WHEN shaped AND regexp_matches(date_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 THEN TRY_CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS sale_date
  FROM p
)
SELECT drop_file, CAST(deliveries AS BIGINT) AS deliveries, first_arrival, last_arrival,
       CAST(rows_first AS BIGINT) AS rows_first, CAST(rows_total AS BIGINT) AS rows_total, sale_date,
       CASE WHEN shaped THEN store_text END AS name_store,
       CAST(CAST(first_arrival AS DATE) - sale_date AS INTEGER) AS days_late, deliveries > 1 AS redelivered
FROM s
