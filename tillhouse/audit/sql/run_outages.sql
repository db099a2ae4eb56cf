-- Each failed run that follows no failure, measured up to its feed's next success.
WITH runs AS (
    SELECT * EXCLUDE (event_at),
           max(if(status = 'running', event_at, NULL)) OVER run AS started_at,
           if(status = 'running', NULL, event_at) AS finished_at
    FROM run_events
    WHERE status IN ('running', 'success', 'failed')
    WINDOW run AS (PARTITION BY run_id)
    QUALIFY row_number() OVER (run ORDER BY status = 'running', event_at DESC, status) = 1
), ended AS (
    SELECT *, row_number() OVER feed AS place, lag(status) OVER feed AS previous
    FROM runs
    WHERE finished_at IS NOT NULL AND source_name IS NOT NULL
    WINDOW feed AS (PARTITION BY source_name ORDER BY finished_at, run_id)
)
SELECT run_id AS first_run_id, source_name, finished_at AS began_at, error_message AS first_error,
       coalesce(min(if(status = 'success', place, NULL)) OVER later, max(place) OVER later + 1)
           - place AS failed_runs,
       min(if(status = 'success', finished_at, NULL)) OVER later AS recovered_at
FROM ended
WINDOW later AS (PARTITION BY source_name ORDER BY place DESC)
QUALIFY status = 'failed' AND previous IS DISTINCT FROM 'failed'
