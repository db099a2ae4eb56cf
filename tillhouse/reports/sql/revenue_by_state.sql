-- The ten states with the highest net revenue.
SELECT state,
       count(DISTINCT customer_key) AS customers,
       sum(net_amount)::DECIMAL(28, 2) AS net_revenue
FROM fact_orders JOIN dim_customer USING (customer_key)
GROUP BY ALL
ORDER BY net_revenue DESC, state NULLS LAST
LIMIT 10
