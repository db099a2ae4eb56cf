-- Rows, nulls and orphans of each foreign key.
WITH links AS (
    SELECT 'fact_customer' AS relation, customer_key AS target,
           customer_key IN (SELECT customer_key FROM dim_customer) AS found
    FROM fact_orders
    UNION ALL
    SELECT 'fact_product', product_key, product_key IN (SELECT product_key FROM dim_product)
    FROM fact_orders
    UNION ALL
    SELECT 'fact_date', order_date_key, order_date_key IN (SELECT date_key FROM dim_date)
    FROM fact_orders
    UNION ALL
    SELECT 'line_cart', cart_id, cart.ingested_at IS NOT NULL
    FROM silver_cart_items LEFT JOIN silver_carts AS cart USING (cart_id, ingestion_date)
    UNION ALL
    SELECT 'line_product', product_id, product.ingested_at IS NOT NULL
    FROM silver_cart_items LEFT JOIN silver_products AS product USING (product_id, ingestion_date)
    UNION ALL
    SELECT 'cart_user', user_id, owner.ingested_at IS NOT NULL
    FROM silver_carts LEFT JOIN silver_users AS owner USING (user_id, ingestion_date)
), relations AS (
    SELECT unnest(['fact_customer', 'fact_product', 'fact_date',
                   'line_cart', 'line_product', 'cart_user']) AS relation
)
SELECT relation,
       count(found) AS checked_rows,
       count(found) - count(target) AS null_rows,
       count(target) FILTER (NOT found) AS orphan_rows,
       count(DISTINCT target) FILTER (NOT found) AS orphan_values,
       min(target) FILTER (NOT found) AS least_orphan
FROM relations LEFT JOIN links USING (relation)
GROUP BY relation
