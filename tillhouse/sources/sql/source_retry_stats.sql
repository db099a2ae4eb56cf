-- Retries, failures, waits and the 95th percentile of latency per date and entity.
SELECT ingestion_date, entity,
       count(*) AS requests,
       count(DISTINCT (shard, page_skip)) FILTER (attempt > 1) AS retried_pages,
       count(DISTINCT (shard, page_skip))
           - count(DISTINCT (shard, page_skip)) FILTER (http_status = 200 AND attempt <= 3)
           AS lost_pages,
       count(*) FILTER (http_status IS NULL) AS no_response,
       count(*) FILTER (http_status >= 400) AS http_errors,
       sum(CASE WHEN attempt > 5 THEN 10 WHEN attempt > 1 THEN [1, 2, 4, 8][attempt - 1] ELSE 0 END
          )::BIGINT AS backoff_seconds,
       (list(elapsed_ms ORDER BY elapsed_ms NULLS LAST))[(count(elapsed_ms) * 95 + 99) // 100]
           AS p95_elapsed_ms
FROM api_pages
GROUP BY ingestion_date, entity
