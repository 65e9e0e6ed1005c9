-- Target states by latest attempt: cards, stored, failed and fetched per size.
WITH st AS (
    SELECT * FROM fetch_log
    QUALIFY row_number() OVER (PARTITION BY print_id, face_name, path
                               ORDER BY attempted_at DESC, attempt_id DESC) = 1
)
SELECT CAST((SELECT count(DISTINCT print_id) FROM fetch_log) AS BIGINT) AS cards,
       CAST(count(*) FILTER (WHERE outcome IN ('fetched', 'skipped_existing')) AS BIGINT) AS stored,
       CAST(count(*) FILTER (WHERE outcome IS NULL OR outcome NOT IN ('fetched', 'skipped_existing')) AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE outcome = 'fetched' AND image_size = 'small') AS BIGINT) AS fetched_small,
       CAST(count(*) FILTER (WHERE outcome = 'fetched' AND image_size = 'normal') AS BIGINT) AS fetched_normal,
       CAST(count(*) FILTER (WHERE outcome = 'fetched' AND image_size = 'large') AS BIGINT) AS fetched_large
FROM st
