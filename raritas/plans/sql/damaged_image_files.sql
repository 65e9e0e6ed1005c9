-- Stored images that are listed only as empty, or fetched and no longer listed.
WITH listed AS (SELECT path, max(length) AS length FROM image_files WHERE path IS NOT NULL GROUP BY path),
stored AS (
    SELECT path, max(attempted_at) AS last_stored_at FROM fetch_log
    WHERE path IS NOT NULL AND outcome IN ('fetched', 'skipped_existing') GROUP BY path
)
SELECT path, 'empty' AS fault, last_stored_at FROM listed LEFT JOIN stored USING (path) WHERE coalesce(length, 0) <= 0
UNION ALL
SELECT path, 'missing', last_stored_at FROM stored ANTI JOIN listed USING (path)
