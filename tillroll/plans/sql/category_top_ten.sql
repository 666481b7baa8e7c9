-- The ten best-selling products by revenue per category.
WITH per AS (
  SELECT p.category AS product_category, r.product_id, p.product_name,
         CAST(SUM(r.quantity) AS BIGINT) AS units, SUM(r.total_amount) AS revenue
  FROM receipt_lines r JOIN product_dim p ON r.product_id = p.product_id
  GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY product_category
                                    ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank
  FROM per
)
SELECT product_category, rank, product_id, product_name, units, revenue FROM ranked WHERE rank <= 10
