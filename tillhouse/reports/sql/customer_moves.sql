-- Successive versions of a customer that differ in country or state.
WITH steps AS (
    SELECT customer_id, valid_from,
           coalesce(country, '') AS to_country,
           coalesce(state, '') AS to_state,
           lag(to_country) OVER history AS from_country,
           lag(to_state) OVER history AS from_state
    FROM dim_customer
    WINDOW history AS (PARTITION BY customer_id ORDER BY valid_from, customer_key)
)
SELECT from_country, from_state, to_country, to_state,
       count(*) AS moves,
       count(DISTINCT customer_id) AS customers,
       max(valid_from) AS last_move_at
FROM steps
WHERE from_country <> to_country OR from_state <> to_state
GROUP BY ALL
