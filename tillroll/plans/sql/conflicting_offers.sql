-- Offers that would change an already stored product.
SELECT * FROM (
  SELECT o.offer_id, o.product_id,
         concat_ws(',', CASE WHEN o.product_name IS DISTINCT FROM p.product_name THEN 'product_name' END,
                        CASE WHEN o.category IS DISTINCT FROM p.category THEN 'category' END,
                        CASE WHEN o.cost_price IS DISTINCT FROM p.cost_price THEN 'cost_price' END) AS changed,
         p.cost_price AS stored_cost, o.cost_price AS offered_cost
  FROM product_offers o JOIN product_dim p ON o.product_id = p.product_id
) WHERE changed <> ''
