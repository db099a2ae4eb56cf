-- Scores from the number of buyers who do strictly worse, which is the rank less one.
WITH buyers AS (
    SELECT customer_id,
           (max(max(full_date)) OVER () - max(full_date))::INTEGER AS recency_days,
           count(DISTINCT order_id) AS orders,
           sum(net_amount)::DECIMAL(28, 2) AS net_revenue,
           count(*) OVER () AS n
    FROM fact_orders
    JOIN dim_date ON order_date_key = date_key
    JOIN dim_customer USING (customer_key)
    GROUP BY customer_id
)
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // n)::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY net_revenue) - 1) // n)::INTEGER AS monetary_score
FROM buyers
