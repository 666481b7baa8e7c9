-- Each product's versions: the values after a date's last offer, from the first date on that they hold.
WITH known AS (
  SELECT product_id, NULL::DATE AS day, product_name, category, cost_price FROM product_dim
  UNION ALL
  SELECT product_id, CAST(offered_at AS DATE),
         last(product_name ORDER BY offered_at, offer_id) FILTER (product_name IS NOT NULL),
         last(category ORDER BY offered_at, offer_id) FILTER (category IS NOT NULL),
         last(cost_price ORDER BY offered_at, offer_id) FILTER (cost_price IS NOT NULL)
  FROM product_offers GROUP BY ALL
), filled AS (
  SELECT product_id, day, last_value(product_name IGNORE NULLS) OVER days AS product_name,
         last_value(category IGNORE NULLS) OVER days AS category,
         last_value(cost_price IGNORE NULLS) OVER days AS cost_price,
         row_number() OVER days AS nth
  FROM known WINDOW days AS (PARTITION BY product_id ORDER BY day NULLS FIRST)
), changed AS (
  SELECT a.* FROM filled a LEFT JOIN filled b ON a.product_id = b.product_id AND a.nth = b.nth + 1
  WHERE a.nth = 1 OR (a.product_name, a.category, a.cost_price)
                     IS DISTINCT FROM (b.product_name, b.category, b.cost_price)
)
SELECT product_id, day AS valid_from, lead(day) OVER (PARTITION BY product_id ORDER BY nth) AS valid_to,
       product_name, category, cost_price
FROM changed
