-- Totals over all facts. The average is worked out in whole cents, halves away from zero.
WITH totals AS (
    SELECT count(DISTINCT order_id) AS total_orders,
           count(*) AS total_order_lines,
           count(DISTINCT customer_key) AS total_customers,
           sum(quantity)::BIGINT AS total_units_sold,
           sum(net_amount)::DECIMAL(28, 2) AS total_net_revenue,
           sum(discount_amount)::DECIMAL(28, 2) AS total_discount_given
    FROM fact_orders
)
SELECT *,
       ((sign(total_net_revenue)
         * (((abs(total_net_revenue) * 200)::HUGEINT + total_orders) // (2 * total_orders))
        )::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS avg_order_value
FROM totals
