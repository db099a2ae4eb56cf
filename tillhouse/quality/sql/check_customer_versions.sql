-- Every problem of every customer version.
WITH versions AS (
    SELECT *,
           lead(valid_from) OVER (person ORDER BY valid_from, customer_key) AS following,
           sum(is_current::INTEGER) OVER person AS open_versions
    FROM dim_customer
    WINDOW person AS (PARTITION BY customer_id)
), named AS (
    SELECT customer_key,
           unnest([if(is_current AND open_versions > 1, 'several_current', NULL),
                   if(following IS NULL AND open_versions = 0, 'no_current', NULL),
                   if(is_current <> (valid_to IS NULL), 'flag_mismatch', NULL),
                   if(valid_to <= valid_from, 'reversed', NULL),
                   if(coalesce(valid_to, 'infinity') > following, 'overlap', NULL),
                   if(valid_to < following, 'gap', NULL)]) AS problem,
           customer_id
    FROM versions
)
SELECT * FROM named WHERE problem IS NOT NULL
