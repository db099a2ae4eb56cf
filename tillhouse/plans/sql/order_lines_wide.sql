-- Each fact with the attributes of its three dimension rows.
SELECT order_key, order_id, quantity, gross_amount, discount_amount, net_amount,
       product_id, product_name, category, brand,
       customer_id, customer_segment, state, country, is_current,
       full_date, week_number, month_name, is_weekend
FROM fact_orders
JOIN dim_date ON order_date_key = date_key
JOIN dim_product USING (product_key)
JOIN dim_customer USING (customer_key)
