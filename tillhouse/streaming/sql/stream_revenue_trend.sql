-- The totals per date and category once all facts are in.
SELECT full_date, category,
       count(*) AS lines,
       count(DISTINCT order_id) AS orders,
       sum(quantity)::BIGINT AS units_sold,
       sum(net_amount)::DECIMAL(28, 2) AS net_revenue
FROM fact_orders
JOIN dim_date ON order_date_key = date_key
JOIN dim_product USING (product_key)
GROUP BY ALL
