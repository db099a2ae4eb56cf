-- Facts whose version is not the last one begun by the end of their day.
WITH searched AS (
    SELECT order_key, full_date, loaded.customer_id, loaded.customer_key,
           begun.customer_key AS as_of_key,
           loaded.state AS loaded_state,
           begun.state AS as_of_state,
           net_amount
    FROM fact_orders
    JOIN dim_date ON order_date_key = date_key
    JOIN dim_customer AS loaded USING (customer_key)
    LEFT JOIN dim_customer AS begun
           ON begun.customer_id = loaded.customer_id
          AND begun.valid_from < full_date + INTERVAL 1 DAY
    QUALIFY row_number()
            OVER (PARTITION BY order_key ORDER BY begun.valid_from DESC, begun.customer_key DESC) = 1
)
SELECT * FROM searched WHERE as_of_key IS DISTINCT FROM customer_key
