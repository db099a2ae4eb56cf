-- Net revenue and distinct orders per date.
SELECT full_date,
       sum(net_amount)::DECIMAL(28, 2) AS net_revenue,
       count(DISTINCT order_id) AS orders
FROM fact_orders JOIN dim_date ON order_date_key = date_key
GROUP BY ALL
ORDER BY full_date
