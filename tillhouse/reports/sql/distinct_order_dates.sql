SELECT DISTINCT full_date
FROM dim_date
WHERE date_key IN (SELECT order_date_key FROM fact_orders)
ORDER BY full_date
