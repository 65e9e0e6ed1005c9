-- Targets whose latest attempt failed with a retryable outcome, with history.
WITH t AS (SELECT * FROM fetch_log WHERE path IS NOT NULL AND url IS NOT NULL),
agg AS (
    SELECT print_id, path, count(*) AS attempts,
           count(*) FILTER (WHERE outcome IN ('http_error', 'exception')) AS failures
    FROM t GROUP BY print_id, path
),
last AS (
    SELECT * FROM t
    QUALIFY row_number() OVER (PARTITION BY print_id, path ORDER BY attempted_at DESC, attempt_id DESC) = 1
)
SELECT l.print_id, l.path, l.url, CAST(a.attempts AS BIGINT) AS attempts,
       CAST(a.failures AS BIGINT) AS failures, l.http_status AS last_status, l.error AS last_error,
       l.attempted_at AS last_attempt_at
FROM last l JOIN agg a ON a.print_id = l.print_id AND a.path = l.path
WHERE l.outcome IN ('http_error', 'exception')
