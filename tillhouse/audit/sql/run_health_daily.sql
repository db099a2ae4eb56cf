-- Outcomes, counters and durations per day and job.
WITH runs AS (
    SELECT * EXCLUDE (event_at),
           max(if(status = 'running', event_at, NULL)) OVER run AS started_at,
           if(status = 'running', NULL, event_at) AS finished_at
    FROM run_events
    WHERE status IN ('running', 'success', 'failed')
    WINDOW run AS (PARTITION BY run_id)
    QUALIFY row_number() OVER (run ORDER BY status = 'running', event_at DESC, status) = 1
), timed AS (
    SELECT *,
           CASE WHEN status = 'success' AND finished_at >= started_at
                THEN (epoch_us(finished_at) - epoch_us(started_at)) // 1000 END AS ms
    FROM runs
)
SELECT coalesce(started_at, finished_at)::DATE AS run_date, job_name,
       count(*) FILTER (status = 'success') AS succeeded,
       count(*) FILTER (status = 'failed') AS failed,
       count(*) FILTER (status = 'running') AS unfinished,
       coalesce(sum(extracted_rows), 0)::BIGINT AS extracted_rows,
       coalesce(sum(inserted_rows), 0)::BIGINT AS inserted_rows,
       (list(ms ORDER BY ms NULLS LAST))[(count(ms) + 1) // 2] AS median_ms,
       max(ms) AS max_ms
FROM timed
GROUP BY run_date, job_name
