-- Expected units per store and product for the seven days after 2026-01-01.
WITH sales AS (
  SELECT DISTINCT * EXCLUDE (ingested_at) FROM receipt_lines
  WHERE "timestamp" < '2026-01-01' AND store_id IN (SELECT store_id FROM store_dim WHERE store_id IS NOT NULL)
    AND product_id IN (SELECT product_id FROM product_dim WHERE product_id IS NOT NULL)
), open_days AS (
  SELECT store_id, COUNT(DISTINCT CAST("timestamp" AS DATE)) AS trading_days FROM sales GROUP BY store_id
), sold AS (
  SELECT store_id, product_id, CAST(SUM(quantity) AS BIGINT) AS units_sold FROM sales GROUP BY ALL
), expected AS (
  SELECT *, 7.0::DOUBLE * units_sold / trading_days AS expected_units
  FROM sold JOIN open_days USING (store_id) WHERE units_sold > 0
)
SELECT store_id, product_id, trading_days, units_sold, expected_units, expected_units * 0.93::DOUBLE AS low_units,
       expected_units * 1.07::DOUBLE AS high_units, expected_units * CAST(cost_price AS DOUBLE) AS purchase_cost
FROM expected JOIN product_dim USING (product_id)
