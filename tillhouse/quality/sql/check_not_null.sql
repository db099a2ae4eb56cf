-- Null product ids, and null measures on lines whose owner and product are known by their date.
WITH judged AS (
    SELECT line.*,
           (EXISTS (SELECT 1 FROM silver_users AS seen
                    WHERE seen.user_id = cart.user_id
                      AND seen.ingestion_date <= line.ingestion_date)
            OR cart.user_id::VARCHAR IN (SELECT customer_id FROM dim_customer WHERE is_current))
           AND
           (EXISTS (SELECT 1 FROM silver_products AS seen
                    WHERE seen.product_id = line.product_id
                      AND seen.ingestion_date <= line.ingestion_date)
            OR line.product_id::VARCHAR IN (SELECT product_id FROM dim_product)) AS is_fact
    FROM silver_cart_items AS line
    LEFT JOIN silver_carts AS cart
           ON cart.cart_id = line.cart_id AND cart.ingestion_date = line.ingestion_date
), named AS (
    SELECT ingestion_date, cart_id, product_id,
           unnest([if(product_id IS NULL, 'product_id', NULL),
                   if(is_fact AND quantity IS NULL, 'quantity', NULL),
                   if(is_fact AND price IS NULL, 'price', NULL),
                   if(is_fact AND total IS NULL, 'total', NULL),
                   if(is_fact AND discounted_total IS NULL, 'discounted_total', NULL)])
           AS column_name
    FROM judged
)
SELECT * FROM named WHERE column_name IS NOT NULL
