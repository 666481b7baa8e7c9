-- Offers inserted and ignored per batch; a batch with a text beyond its limit inserts nothing.
WITH judged AS (
SELECT *, COALESCE(LENGTH(product_id) > 20, FALSE) OR COALESCE(LENGTH(product_name) > 100, FALSE)
          OR COALESCE(LENGTH(category) > 50, FALSE) AS too_long
FROM product_offers
), marked AS (
SELECT *, BOOL_OR(too_long) OVER (PARTITION BY offered_at) AS refused FROM judged
), ranked AS (
SELECT *, NOT refused AND ROW_NUMBER() OVER (PARTITION BY product_id, refused ORDER BY offered_at, offer_id) = 1
          AND product_id NOT IN (SELECT product_id FROM product_dim) AS enters
FROM marked
)
SELECT offered_at, COUNT(*) AS offers, COUNT(*) FILTER (too_long) AS violations, NOT refused AS accepted,
       COUNT(*) FILTER (enters) AS inserted, COUNT(*) FILTER (NOT refused AND NOT enters) AS ignored
FROM ranked GROUP BY offered_at, refused
