-- Revenue, summed mart profit and margin per category.
WITH mart AS (
{{mart of receipt_lines}}
)
SELECT product_category, CAST(SUM(total_revenue) AS DOUBLE) AS revenue,
       CAST(SUM(net_profit) AS DOUBLE) AS profit,
       CASE WHEN SUM(total_revenue) <> 0 THEN CAST(SUM(net_profit) AS DOUBLE) / CAST(SUM(total_revenue) AS DOUBLE) END AS margin
FROM mart GROUP BY 1
