-- Header less lines, for carts where that isn't zero.
WITH sums AS (
    SELECT ingestion_date, cart_id,
           sum(TRY_CAST(total::VARCHAR AS DECIMAL(18, 2))) AS gross,
           sum(TRY_CAST(discounted_total::VARCHAR AS DECIMAL(18, 2))) AS net,
           sum(TRY_CAST(quantity AS INTEGER)) AS units,
           count(*) AS lines
    FROM silver_cart_items
    GROUP BY ALL
)
SELECT ingestion_date, cart_id,
       (TRY_CAST(total::VARCHAR AS DECIMAL(18, 2)) - coalesce(gross, 0))::DECIMAL(28, 2)
           AS total_gap,
       (TRY_CAST(discounted_total::VARCHAR AS DECIMAL(18, 2)) - coalesce(net, 0))::DECIMAL(28, 2)
           AS net_gap,
       (TRY_CAST(total_quantity AS INTEGER) - coalesce(units, 0))::BIGINT AS quantity_gap,
       TRY_CAST(total_products AS INTEGER) - coalesce(lines, 0) AS line_gap
FROM silver_carts LEFT JOIN sums USING (ingestion_date, cart_id)
WHERE total_gap <> 0 OR net_gap <> 0 OR quantity_gap <> 0 OR line_gap <> 0
