-- Each run as its deciding event describes it: the later end, a failure on a tie, else the start.
WITH runs AS (
    SELECT * EXCLUDE (event_at),
           max(if(status = 'running', event_at, NULL)) OVER run AS started_at,
           if(status = 'running', NULL, event_at) AS finished_at
    FROM run_events
    WHERE status IN ('running', 'success', 'failed')
    WINDOW run AS (PARTITION BY run_id)
    QUALIFY row_number() OVER (run ORDER BY status = 'running', event_at DESC, status) = 1
)
SELECT run_id, job_name, source_name, status, started_at, finished_at,
       extracted_rows, inserted_rows, updated_rows, rejected_rows, error_message
FROM runs
