WITH records AS (
    SELECT 'dim_customer' AS table_name, customer_key AS row_key, to_json(t) AS record,
           ['customer_id', 'valid_from'] AS natural_key
    FROM staged_dim_customer t
    UNION ALL
    SELECT 'dim_product', product_key, to_json(t), ['product_id'] FROM staged_dim_product t
    UNION ALL
    SELECT 'dim_date', date_key, to_json(t), ['full_date'] FROM staged_dim_date t
    UNION ALL
    SELECT 'fact_orders', order_key, to_json(t), ['order_id', 'order_item_id', 'order_date_key']
    FROM staged_fact_orders t
), cells AS (
    SELECT table_name, row_key, name, json_extract_string(record, name) AS content
    FROM (SELECT *, unnest(json_keys(record)) AS name FROM records)
), keyed AS (
    SELECT *, json_extract_string(record, natural_key[1]) AS one,
           json_extract_string(record, coalesce(natural_key[2], natural_key[1])) AS two,
           json_extract_string(record, natural_key[-1]) AS three
    FROM records
), findings AS (
    SELECT table_name, row_key, 'missing_value' AS rule, name AS column_names FROM cells
    WHERE content IS NULL AND name NOT IN (
        'customer_name', 'email', 'city', 'state', 'country', 'customer_segment', 'valid_to',
        'product_name', 'category', 'subcategory', 'brand', 'order_status', 'source_system')
    UNION ALL
    SELECT table_name, row_key, 'overlong_text', name FROM cells
    WHERE length(content) > CASE WHEN name IN ('customer_name', 'email', 'product_name') THEN 255
                                 WHEN name IN ('day_name', 'month_name') THEN 20
                                 WHEN name = 'order_status' THEN 50
                                 ELSE 100 END
    UNION ALL
    SELECT table_name, row_key, 'shared_primary_key', json_keys(record)[1] FROM records
    QUALIFY count(row_key) OVER (PARTITION BY table_name, row_key) > 1
    UNION ALL
    SELECT table_name, row_key, 'shared_natural_key', array_to_string(natural_key, ',') FROM keyed
    QUALIFY count(one || two || three) OVER (PARTITION BY table_name, one, two, three) > 1
    UNION ALL
    SELECT 'fact_orders', order_key, 'no_target', 'customer_key'
    FROM staged_fact_orders ANTI JOIN staged_dim_customer USING (customer_key)
    WHERE customer_key IS NOT NULL
    UNION ALL
    SELECT 'fact_orders', order_key, 'no_target', 'product_key'
    FROM staged_fact_orders ANTI JOIN staged_dim_product USING (product_key)
    WHERE product_key IS NOT NULL
    UNION ALL
    SELECT 'fact_orders', order_key, 'no_target', 'order_date_key'
    FROM staged_fact_orders ANTI JOIN staged_dim_date ON order_date_key = date_key
    WHERE order_date_key IS NOT NULL
)
SELECT table_name, row_key, rule, column_names, count(*) AS row_count FROM findings GROUP BY ALL
