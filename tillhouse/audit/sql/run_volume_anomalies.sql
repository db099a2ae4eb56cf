-- Successful runs far from the median of their feed's seven runs before.
WITH runs AS (
    SELECT * EXCLUDE (event_at),
           max(if(status = 'running', event_at, NULL)) OVER run AS started_at,
           if(status = 'running', NULL, event_at) AS finished_at
    FROM run_events
    WHERE status IN ('running', 'success', 'failed')
    WINDOW run AS (PARTITION BY run_id)
    QUALIFY row_number() OVER (run ORDER BY status = 'running', event_at DESC, status) = 1
), compared AS (
    SELECT run_id, source_name, finished_at, extracted_rows,
           list_sort(list(extracted_rows) OVER earlier)[4] AS usual_rows
    FROM runs
    WHERE status = 'success' AND source_name IS NOT NULL AND extracted_rows IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY source_name ORDER BY finished_at, run_id
        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER earlier = 7
)
SELECT *,
       CASE WHEN extracted_rows::HUGEINT * 2 < usual_rows THEN 'drop'
            WHEN extracted_rows > usual_rows::HUGEINT * 2 THEN 'spike' END AS direction
FROM compared
WHERE direction IS NOT NULL
