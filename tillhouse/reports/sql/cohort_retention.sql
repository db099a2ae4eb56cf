-- Activity of each weekly cohort in the weeks after its first purchase.
WITH lines AS (
    SELECT customer_id, net_amount,
           date_trunc('week', full_date)::DATE AS week_start,
           min(week_start) OVER (PARTITION BY customer_id) AS cohort_week
    FROM fact_orders
    JOIN dim_date ON order_date_key = date_key
    JOIN dim_customer USING (customer_key)
), cohorts AS (
    SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY ALL
)
SELECT cohort_week,
       ((week_start - cohort_week) // 7)::INTEGER AS weeks_since,
       cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention,
       sum(net_amount)::DECIMAL(28, 2) AS net_revenue
FROM lines JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week_start, cohort_size
