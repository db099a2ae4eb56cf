-- Lines and facts that don't agree, on the dates that both tables have.
WITH lines AS (
    SELECT strftime(ingestion_date, '%Y%m%d')::BIGINT AS order_date_key,
           cart_id::VARCHAR AS order_id, product_id::VARCHAR AS order_item_id, ingested_at,
           quantity AS silver_quantity,
           TRY_CAST(discounted_total::VARCHAR AS DECIMAL(18, 2)) AS silver_net
    FROM silver_cart_items
)
SELECT order_date_key, order_id, order_item_id,
       CASE WHEN order_key IS NULL THEN 'only_silver'
            WHEN ingested_at IS NULL THEN 'only_fact'
            WHEN silver_quantity IS DISTINCT FROM quantity
              OR silver_net IS DISTINCT FROM net_amount THEN 'differs' END AS finding,
       silver_quantity, quantity AS fact_quantity, silver_net, net_amount AS fact_net
FROM lines FULL JOIN fact_orders USING (order_date_key, order_id, order_item_id)
WHERE finding IS NOT NULL
  AND order_item_id IS NOT NULL
  AND order_date_key IN (SELECT order_date_key FROM lines
                         INTERSECT SELECT order_date_key FROM fact_orders)
