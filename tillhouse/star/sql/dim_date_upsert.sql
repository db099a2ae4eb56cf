-- The calendar plus the silver dates that it has neither by date nor by key.
WITH offered AS (
    SELECT strftime(day, '%Y%m%d')::BIGINT AS day_key, day
    FROM (SELECT ingestion_date AS day FROM silver_products
          UNION SELECT ingestion_date FROM silver_users
          UNION SELECT ingestion_date FROM silver_carts
          UNION SELECT ingestion_date FROM silver_cart_items)
)
SELECT * FROM dim_date
UNION ALL
SELECT day_key, day, dayofmonth(day)::INTEGER, dayname(day), strftime(day, '%W')::INTEGER,
       month(day)::INTEGER, monthname(day), quarter(day)::INTEGER, year(day)::INTEGER,
       isodow(day) >= 6
FROM offered
WHERE NOT EXISTS (SELECT 1 FROM dim_date WHERE date_key = day_key OR full_date = day)
