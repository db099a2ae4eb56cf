-- Buying versions and revenue per segment. The ratio is worked out in whole cents.
WITH segments AS (
    SELECT customer_segment,
           count(DISTINCT customer_key) AS customers,
           sum(net_amount)::DECIMAL(28, 2) AS net_revenue
    FROM fact_orders JOIN dim_customer USING (customer_key)
    GROUP BY ALL
)
SELECT *,
       ((sign(net_revenue) * (((abs(net_revenue) * 200)::HUGEINT + customers) // (2 * customers))
        )::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS revenue_per_customer
FROM segments
ORDER BY net_revenue DESC
