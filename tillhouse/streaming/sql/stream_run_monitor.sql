-- The runs with an alert once all events are in.
WITH runs AS (
    SELECT * EXCLUDE (event_at),
           max(if(status = 'running', event_at, NULL)) OVER run AS started_at,
           if(status = 'running', NULL, event_at) AS finished_at
    FROM run_events
    WHERE status IN ('running', 'success', 'failed')
    WINDOW run AS (PARTITION BY run_id)
    QUALIFY row_number() OVER (run ORDER BY status = 'running', event_at DESC, status) = 1
), judged AS (
    SELECT run_id, source_name,
           CASE WHEN status = 'failed' THEN 'failed'
                WHEN started_at IS NULL THEN 'no_start'
                WHEN finished_at > started_at + INTERVAL 1 HOUR THEN 'slow'
                WHEN finished_at IS NULL
                 AND started_at + INTERVAL 1 HOUR < (SELECT max(event_at) FROM run_events)
                THEN 'stuck' END AS alert,
           started_at, finished_at
    FROM runs
)
SELECT * FROM judged WHERE alert IS NOT NULL
