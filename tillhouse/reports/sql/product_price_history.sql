-- Runs of successive snapshots with the same price.
WITH marked AS (
    SELECT product_id, ingestion_date, price,
           row_number() OVER dates = 1 OR price IS DISTINCT FROM lag(price) OVER dates AS starts
    FROM silver_products
    WINDOW dates AS (PARTITION BY product_id ORDER BY ingestion_date)
), numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY product_id ORDER BY ingestion_date) AS run
    FROM marked
), periods AS (
    SELECT product_id, min(ingestion_date) AS valid_from, first(price) AS price,
           count(*) AS snapshots
    FROM numbered
    GROUP BY product_id, run
)
SELECT product_id, valid_from, lead(valid_from) OVER runs AS valid_to,
       price, lag(price) OVER runs AS previous_price, snapshots
FROM periods
WINDOW runs AS (PARTITION BY product_id ORDER BY valid_from)
