-- Every customer with their current version and their purchases under all versions.
WITH persons AS (
    SELECT customer_id, count(*) AS versions FROM dim_customer GROUP BY ALL
), latest AS (
    SELECT * FROM dim_customer
    WHERE is_current
    QUALIFY customer_key = max(customer_key) OVER (PARTITION BY customer_id)
), bought AS (
    SELECT customer_id, count(DISTINCT order_id) AS orders, sum(quantity) AS units,
           sum(net_amount) AS amount, min(full_date) AS first_day, max(full_date) AS last_day
    FROM fact_orders
    JOIN dim_date ON order_date_key = date_key
    JOIN dim_customer USING (customer_key)
    GROUP BY ALL
)
SELECT customer_id, versions, customer_name, state, customer_segment,
       coalesce(orders, 0) AS orders,
       coalesce(units, 0)::BIGINT AS units,
       coalesce(amount, 0)::DECIMAL(28, 2) AS net_revenue,
       first_day AS first_order_date,
       last_day AS last_order_date
FROM persons LEFT JOIN latest USING (customer_id) LEFT JOIN bought USING (customer_id)
