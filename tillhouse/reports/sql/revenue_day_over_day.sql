-- Each category's revenue on every calendar day, with its change and its seven-day total.
WITH sales AS (
    SELECT category, full_date, sum(net_amount) AS amount
    FROM fact_orders
    JOIN dim_date ON order_date_key = date_key
    JOIN dim_product USING (product_key)
    GROUP BY ALL
), grid AS (
    SELECT category,
           unnest((SELECT generate_series(min(full_date), max(full_date), INTERVAL 1 DAY)
                   FROM sales))::DATE AS full_date
    FROM (SELECT DISTINCT category FROM sales)
), filled AS (
    SELECT grid.*,
           coalesce(amount, 0)::DECIMAL(28, 2) AS net_revenue,
           grid.full_date IN (SELECT full_date FROM sales) AS day_loaded
    FROM grid
    LEFT JOIN sales
           ON sales.category IS NOT DISTINCT FROM grid.category AND sales.full_date = grid.full_date
)
SELECT *,
       (net_revenue - lag(net_revenue) OVER days)::DECIMAL(28, 2) AS day_change,
       day_change::DOUBLE / nullif(lag(net_revenue) OVER days, 0)::DOUBLE AS day_change_ratio,
       (sum(net_revenue) OVER (days ROWS 6 PRECEDING))::DECIMAL(28, 2) AS revenue_7d
FROM filled
WINDOW days AS (PARTITION BY category ORDER BY full_date)
