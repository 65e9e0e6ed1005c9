-- Terms a catalog gained or lost between one fetch and the one before it.
WITH fetches AS (
    SELECT catalog, fetched_at, lag(fetched_at) OVER (PARTITION BY catalog ORDER BY fetched_at) AS previous_fetched_at
    FROM (SELECT DISTINCT catalog, fetched_at FROM type_catalogs)
),
terms AS (
    SELECT DISTINCT catalog, fetched_at, term
    FROM (SELECT catalog, fetched_at, unnest(data) AS term FROM type_catalogs) WHERE term IS NOT NULL AND term <> ''
)
SELECT f.catalog, f.fetched_at, t.term, 'added' AS change, f.previous_fetched_at
FROM fetches f JOIN terms t USING (catalog, fetched_at)
WHERE f.previous_fetched_at IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM terms p WHERE p.catalog = f.catalog AND p.fetched_at = f.previous_fetched_at AND p.term = t.term)
UNION ALL
SELECT f.catalog, f.fetched_at, p.term, 'removed', f.previous_fetched_at
FROM fetches f JOIN terms p ON p.catalog = f.catalog AND p.fetched_at = f.previous_fetched_at
WHERE NOT EXISTS (SELECT 1 FROM terms t WHERE t.catalog = f.catalog AND t.fetched_at = f.fetched_at AND t.term = p.term)
