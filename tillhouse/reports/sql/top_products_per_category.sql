-- The five best products of each month and category.
WITH sales AS (
    SELECT date_trunc('month', full_date)::DATE AS month_start,
           category, product_key, product_id, product_name,
           sum(quantity)::BIGINT AS units_sold,
           sum(net_amount)::DECIMAL(28, 2) AS net_revenue
    FROM fact_orders
    JOIN dim_date ON order_date_key = date_key
    JOIN dim_product USING (product_key)
    GROUP BY ALL
)
SELECT month_start, category,
       (row_number() OVER (peers ORDER BY net_revenue DESC, product_key))::INTEGER AS place,
       product_id, product_name, units_sold, net_revenue,
       net_revenue::DOUBLE / nullif(sum(net_revenue) OVER peers, 0)::DOUBLE AS category_share
FROM sales
WINDOW peers AS (PARTITION BY month_start, category)
QUALIFY place <= 5
