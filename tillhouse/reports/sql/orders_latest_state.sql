-- Each order as booked on its last date, and what its earlier dates add.
WITH lines AS (
    SELECT *, full_date = max(full_date) OVER (PARTITION BY order_id) AS is_last
    FROM fact_orders JOIN dim_date ON order_date_key = date_key
)
SELECT order_id,
       min(full_date) AS first_date,
       max(full_date) AS last_date,
       count(DISTINCT full_date) AS dates_booked,
       max(customer_key) FILTER (is_last) AS customer_key,
       count(*) FILTER (is_last) AS lines,
       (sum(quantity) FILTER (is_last))::BIGINT AS units,
       (sum(net_amount) FILTER (is_last))::DECIMAL(28, 2) AS net_amount,
       coalesce(sum(net_amount) FILTER (NOT is_last), 0)::DECIMAL(28, 2) AS repeated_amount
FROM lines
GROUP BY order_id
