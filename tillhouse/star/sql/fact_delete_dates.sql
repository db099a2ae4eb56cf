-- Lines and revenue of every date key but the four that are undone.
SELECT coalesce(dim_date.date_key, order_date_key) AS date_key, full_date,
       count(order_key) AS lines,
       coalesce(sum(net_amount), 0)::DECIMAL(28, 2) AS net_revenue
FROM dim_date FULL JOIN fact_orders ON order_date_key = dim_date.date_key
WHERE coalesce(dim_date.date_key, order_date_key) NOT IN (20240921, 20241027, 20241201, 20200101)
GROUP BY ALL
