WITH customers AS (
    SELECT *, count(customer_id || valid_from) OVER (PARTITION BY customer_id, valid_from) AS copies
    FROM dim_customer
), products AS (
    SELECT *, count(product_id) OVER (PARTITION BY product_id) AS copies FROM dim_product
), days AS (
    SELECT *, count(full_date) OVER (PARTITION BY full_date) AS copies FROM dim_date
), facts AS (
    SELECT *, count(order_id || order_item_id || order_date_key)
              OVER (PARTITION BY order_id, order_item_id, order_date_key) AS copies
    FROM fact_orders
), judged AS (
    SELECT 'dim_customer' AS table_name, customer_key AS row_key, copies,
           (customer_key IS NULL OR customer_id IS NULL OR valid_from IS NULL
            OR is_current IS NULL OR created_at IS NULL) AS incomplete,
           (greatest(length(customer_name), length(email)) > 255
            OR greatest(length(customer_id), length(city), length(state), length(country),
                        length(customer_segment)) > 100) AS too_long
    FROM customers
    UNION ALL
    SELECT 'dim_product', product_key, copies,
           product_key IS NULL OR product_id IS NULL OR created_at IS NULL,
           length(product_name) > 255
           OR greatest(length(product_id), length(category), length(subcategory),
                       length(brand)) > 100
    FROM products
    UNION ALL
    SELECT 'dim_date', date_key, copies,
           date_key + day_number + week_number + month_number + quarter_number + year_number IS NULL
           OR full_date IS NULL OR day_name || month_name IS NULL OR is_weekend IS NULL,
           greatest(length(day_name), length(month_name)) > 20
    FROM days
    UNION ALL
    SELECT 'fact_orders', order_key, copies,
           order_key IS NULL OR order_id || order_item_id IS NULL OR customer_key IS NULL
           OR product_key IS NULL OR order_date_key IS NULL OR quantity IS NULL
           OR unit_price IS NULL OR discount_amount IS NULL OR gross_amount IS NULL
           OR net_amount IS NULL OR loaded_at IS NULL,
           length(order_status) > 50
           OR greatest(length(order_id), length(order_item_id), length(source_system)) > 100
    FROM facts
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, row_key) AS key_copies FROM judged
)
SELECT table_name,
       count(copies) AS checked_rows,
       count(*) FILTER (key_copies > 1) AS shared_primary_key,
       count(*) FILTER (copies > 1) AS shared_natural_key,
       count(*) FILTER (incomplete) AS missing_value,
       count(*) FILTER (too_long) AS overlong_text
FROM (VALUES ('dim_customer'), ('dim_product'), ('dim_date'), ('fact_orders')) names(table_name)
LEFT JOIN counted USING (table_name)
GROUP BY table_name
