-- The newest stock against the units sold in the last 28 days of the facts.
WITH dated AS (
    SELECT * FROM fact_orders JOIN dim_date ON order_date_key = date_key
), recent AS (
    SELECT * FROM dated WHERE full_date > (SELECT max(full_date) - 28 FROM dated)
), listed AS (
    SELECT product_id, stock, coalesce(sum(quantity), 0)::BIGINT AS units_28d
    FROM silver_products LEFT JOIN recent ON order_item_id = product_id::VARCHAR
    WHERE ingestion_date = (SELECT max(ingestion_date) FROM silver_products)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN units_28d > 0 THEN stock::DOUBLE * 28 / units_28d END AS days_of_cover,
       CASE WHEN stock IS NULL THEN 'unknown'
            WHEN stock <= 0 THEN 'out'
            WHEN units_28d <= 0 THEN 'idle'
            WHEN days_of_cover < 7 THEN 'low'
            ELSE 'ok' END AS status
FROM listed
