-- Products that differ between each snapshot and the one before it.
WITH steps AS (
    SELECT ingestion_date AS day, lag(ingestion_date) OVER (ORDER BY ingestion_date) AS previous_date
    FROM (SELECT DISTINCT ingestion_date FROM silver_products)
    QUALIFY previous_date IS NOT NULL
), a AS (
    SELECT * FROM steps JOIN silver_products ON ingestion_date = previous_date
), b AS (
    SELECT * FROM steps JOIN silver_products ON ingestion_date = day
), compared AS (
    SELECT day, product_id, previous_date,
           concat_ws(',',
               if(a.title IS DISTINCT FROM b.title, 'title', NULL),
               if(a.category IS DISTINCT FROM b.category, 'category', NULL),
               if(a.brand IS DISTINCT FROM b.brand, 'brand', NULL),
               if(a.price IS DISTINCT FROM b.price, 'price', NULL),
               if(a.discount_percentage IS DISTINCT FROM b.discount_percentage,
                  'discount_percentage', NULL),
               if(a.stock IS DISTINCT FROM b.stock, 'stock', NULL),
               if(a.availability_status IS DISTINCT FROM b.availability_status,
                  'availability_status', NULL)) AS differing,
           CASE WHEN a.ingestion_date IS NULL THEN 'added'
                WHEN b.ingestion_date IS NULL THEN 'removed'
                WHEN differing <> '' THEN 'changed' END AS change
    FROM a FULL JOIN b USING (day, previous_date, product_id)
)
SELECT day AS ingestion_date, product_id, previous_date, change,
       if(change = 'changed', differing, NULL) AS changed_columns
FROM compared
WHERE change IS NOT NULL
