-- The ten groups of name, category and brand with the highest net revenue.
SELECT product_name, category, brand,
       sum(quantity)::BIGINT AS units_sold,
       sum(net_amount)::DECIMAL(28, 2) AS net_revenue
FROM fact_orders JOIN dim_product USING (product_key)
GROUP BY ALL
ORDER BY net_revenue DESC, product_name NULLS LAST, category NULLS LAST, brand NULLS LAST
LIMIT 10
