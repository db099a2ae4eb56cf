-- The load status of every day in the calendar's span.
WITH days AS (
    SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE
           AS full_date
    FROM dim_date
)
SELECT full_date,
       CASE WHEN count(date_key) = 0 THEN 'missing'
            WHEN count(order_key) = 0 THEN 'no_facts'
            WHEN min(loaded_at)::DATE > full_date THEN 'backfilled'
            ELSE 'loaded' END AS status,
       count(order_key) AS lines,
       min(loaded_at) AS first_loaded_at
FROM days
LEFT JOIN dim_date USING (full_date)
LEFT JOIN fact_orders ON order_date_key = date_key
GROUP BY full_date
