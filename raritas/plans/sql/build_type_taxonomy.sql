-- (kind, category, term) from the newest fetch of each term catalog.
WITH newest AS (
    SELECT * FROM type_catalogs QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY catalog)
),
terms AS (SELECT catalog, unnest(data) AS term FROM newest),
stems AS (SELECT catalog, term, regexp_extract(catalog, '^(.*)-types$', 1) AS stem FROM terms),
cats AS (
    SELECT CASE WHEN catalog = 'supertypes' THEN 'supertype' WHEN catalog = 'card-types' THEN 'type'
                ELSE 'subtype' END AS kind,
           unnest(CASE WHEN catalog IN ('supertypes', 'card-types') THEN [NULL]::VARCHAR[]
                       WHEN catalog = 'spell-types' THEN ['Spell', 'Ritual']
                       ELSE [upper(substr(stem, 1, 1)) || substr(stem, 2)] END) AS category,
           term
    FROM stems WHERE term IS NOT NULL AND term <> ''
)
SELECT DISTINCT kind, category, term FROM cats
