-- All products by revenue, classed by the share that the better ones have earned.
WITH catalogue AS (
    SELECT product_key, product_id, coalesce(sum(net_amount), 0)::DECIMAL(28, 2) AS net_revenue
    FROM dim_product LEFT JOIN fact_orders USING (product_key)
    GROUP BY ALL
), ranked AS (
    SELECT *,
           row_number() OVER best AS place,
           sum(net_revenue) OVER best AS so_far,
           sum(greatest(net_revenue, 0)) OVER () AS total
    FROM catalogue
    WINDOW best AS (ORDER BY net_revenue DESC, product_key)
)
SELECT product_id, net_revenue, place,
       CASE WHEN net_revenue > 0 THEN so_far::DOUBLE / total::DOUBLE END AS cumulative_share,
       CASE WHEN net_revenue <= 0 THEN 'none'
            WHEN (so_far - net_revenue) * 100 < total * 80 THEN 'A'
            WHEN (so_far - net_revenue) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
