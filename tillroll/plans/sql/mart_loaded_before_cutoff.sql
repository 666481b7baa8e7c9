-- The mart from lines loaded before 2025-07-01.
{{mart of (SELECT * FROM receipt_lines WHERE ingested_at < TIMESTAMP '2025-07-01 00:00:00')}}
