-- The newest user snapshot (b) against each customer's current version (a).
WITH b AS (
    SELECT ingestion_date, user_id::VARCHAR AS customer_id,
           first_name || ' ' || last_name AS customer_name, email, city, state, country,
           coalesce(
               ['Gen Z (<25)', 'Millennial (25-39)', 'Gen X (40-54)', 'Boomer+ (55+)']
                   [1 + (age >= 25)::INTEGER + (age >= 40)::INTEGER + (age >= 55)::INTEGER],
               'Unknown') AS customer_segment
    FROM silver_users
    WHERE ingestion_date = (SELECT max(ingestion_date) FROM silver_users)
), a AS (
    SELECT * FROM dim_customer
    WHERE is_current
    QUALIFY customer_key = max(customer_key) OVER (PARTITION BY customer_id)
), compared AS (
    SELECT customer_id, customer_key,
           concat_ws(',',
               if(coalesce(a.customer_name, '') = coalesce(b.customer_name, ''),
                  NULL, 'customer_name'),
               if(coalesce(a.email, '') = coalesce(b.email, ''), NULL, 'email'),
               if(coalesce(a.city, '') = coalesce(b.city, ''), NULL, 'city'),
               if(coalesce(a.state, '') = coalesce(b.state, ''), NULL, 'state'),
               if(coalesce(a.country, '') = coalesce(b.country, ''), NULL, 'country'),
               if(coalesce(a.customer_segment, '') = coalesce(b.customer_segment, ''),
                  NULL, 'customer_segment')) AS differing,
           CASE WHEN customer_key IS NULL THEN 'new'
                WHEN ingestion_date IS NULL THEN 'absent'
                WHEN differing <> '' THEN 'changed' END AS change
    FROM a FULL JOIN b USING (customer_id)
)
SELECT customer_id, change, customer_key, if(change = 'changed', differing, NULL) AS changed_columns
FROM compared
WHERE change IS NOT NULL
