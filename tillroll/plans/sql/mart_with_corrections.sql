-- The daily sales mart after all catalog offers: each product's last offered values count.
WITH offered AS (
  SELECT product_id,
         last(category ORDER BY offered_at, offer_id) FILTER (category IS NOT NULL) AS new_category,
         last(cost_price ORDER BY offered_at, offer_id) FILTER (cost_price IS NOT NULL) AS new_cost
  FROM product_offers GROUP BY product_id
), corrected AS (
  SELECT product_id, COALESCE(new_category, category) AS category, COALESCE(new_cost, cost_price) AS cost_price
  FROM product_dim FULL JOIN offered USING (product_id)
)
SELECT * FROM (WITH product_dim AS (SELECT * FROM corrected) {{mart of receipt_lines}})
