-- Units and net revenue per product category.
SELECT category,
       sum(quantity)::BIGINT AS units_sold,
       sum(net_amount)::DECIMAL(28, 2) AS net_revenue
FROM fact_orders JOIN dim_product USING (product_key)
GROUP BY ALL
ORDER BY net_revenue DESC
