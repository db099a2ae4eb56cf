-- Each line's outcome. Amounts go through text, so that they count by their decimal spelling.
WITH looked_up AS (
    SELECT line.ingestion_date, line.cart_id, line.product_id,
           cart.cart_id IS NOT NULL AS has_header,
           (SELECT max(customer_key) FROM dim_customer
            WHERE is_current AND customer_id = cart.user_id::VARCHAR) AS buyer,
           (SELECT max(product_key) FROM dim_product
            WHERE dim_product.product_id = line.product_id::VARCHAR) AS product,
           TRY_CAST(line.quantity AS INTEGER) AS units,
           TRY_CAST(line.price::VARCHAR AS DECIMAL(18, 2)) AS unit,
           TRY_CAST(line.total::VARCHAR AS DECIMAL(18, 2)) AS gross,
           TRY_CAST(line.discounted_total::VARCHAR AS DECIMAL(18, 2)) AS net,
           TRY_CAST(gross::DECIMAL(28, 2) - net AS DECIMAL(18, 2)) AS discount
    FROM silver_cart_items AS line
    LEFT JOIN silver_carts AS cart
           ON cart.cart_id = line.cart_id AND cart.ingestion_date = line.ingestion_date
)
SELECT ingestion_date, cart_id, product_id,
       CASE WHEN NOT has_header THEN 'no_header'
            WHEN buyer IS NULL THEN 'no_customer'
            WHEN product IS NULL THEN 'no_product'
            WHEN units IS NULL OR unit IS NULL OR discount IS NULL THEN 'bad_measure'
            ELSE 'loaded' END AS outcome,
       if(outcome = 'loaded', buyer, NULL) AS customer_key,
       if(outcome = 'loaded', product, NULL) AS product_key,
       if(outcome = 'loaded', units, NULL) AS quantity,
       if(outcome = 'loaded', unit, NULL) AS unit_price,
       if(outcome = 'loaded', gross, NULL) AS gross_amount,
       if(outcome = 'loaded', net, NULL) AS net_amount,
       if(outcome = 'loaded', discount, NULL) AS discount_amount
FROM looked_up
