-- A version begins wherever a user's tracked attributes differ from their previous snapshot.
WITH sightings AS (
    SELECT ingestion_date, user_id::VARCHAR AS customer_id,
           first_name || ' ' || last_name AS customer_name, email, city, state, country,
           coalesce(
               ['Gen Z (<25)', 'Millennial (25-39)', 'Gen X (40-54)', 'Boomer+ (55+)']
                   [1 + (age >= 25)::INTEGER + (age >= 40)::INTEGER + (age >= 55)::INTEGER],
               'Unknown') AS customer_segment
    FROM silver_users
), compared AS (
    SELECT *,
           [coalesce(part, '') FOR part
            IN [customer_name, email, city, state, country, customer_segment]] AS tracked
    FROM sightings
), starts AS (
    SELECT * FROM compared
    QUALIFY tracked IS DISTINCT FROM
            lag(tracked) OVER (PARTITION BY customer_id ORDER BY ingestion_date)
)
SELECT customer_id,
       ingestion_date AS valid_from,
       lead(ingestion_date) OVER (PARTITION BY customer_id ORDER BY ingestion_date) AS valid_to,
       valid_to IS NULL AS is_current,
       customer_name, email, city, state, country, customer_segment
FROM starts
