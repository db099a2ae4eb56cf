-- Every subtotal of month, category and segment.
WITH lines AS (
    SELECT *, date_trunc('month', full_date)::DATE AS month_start
    FROM fact_orders
    JOIN dim_date ON order_date_key = date_key
    JOIN dim_product USING (product_key)
    JOIN dim_customer USING (customer_key)
)
SELECT grouping(month_start, category, customer_segment)::INTEGER AS level,
       month_start, category, customer_segment,
       count(DISTINCT order_id) AS orders,
       sum(quantity)::BIGINT AS units_sold,
       sum(discount_amount)::DECIMAL(28, 2) AS discount_given,
       sum(net_amount)::DECIMAL(28, 2) AS net_revenue
FROM lines
GROUP BY CUBE (month_start, category, customer_segment)
HAVING count(*) > 0
