-- Stored images whose source url differs from the one they were last fetched from.
WITH latest AS (
    SELECT * FROM card_printings
    QUALIFY row_number() OVER (PARTITION BY print_id ORDER BY updated_at DESC, landed_at DESC) = 1
),
named AS (
    SELECT * FROM latest WHERE lang = 'en' AND (layout IS NULL OR layout <> 'art_series') AND name IS NOT NULL
),
faces AS (
    SELECT print_id, name, "set", collector_number, 0 AS face_index, NULL::VARCHAR AS face_name, image_uris AS u
    FROM named WHERE image_uris IS NOT NULL
    UNION ALL
    SELECT print_id, name, "set", collector_number, i, coalesce(f.name, 'face' || CAST(i AS VARCHAR)), f.image_uris
    FROM (SELECT *, unnest(card_faces) AS f, generate_subscripts(card_faces, 1) AS i
          FROM named WHERE image_uris IS NULL AND card_faces IS NOT NULL)
),
targets AS (
    SELECT print_id, CAST(face_index AS INTEGER) AS face_index, coalesce(u.small, u.normal, u.large) AS url,
           rtrim(regexp_replace(name, '[^\p{L}\p{N} _\-★]', '', 'g'), ' ') || '/'
           || coalesce("set", 'unknown_set') || '_' || coalesce(collector_number, 'unknown_number')
           || CASE WHEN face_name IS NOT NULL
                   THEN '_' || rtrim(regexp_replace(face_name, '[^\p{L}\p{N} _\-★]', '', 'g'), ' ') ELSE '' END
           || CASE WHEN u.normal IS NULL THEN '.jpg'
                   WHEN contains(regexp_extract(u.normal, '[^/]*$'), '.')
                   THEN split_part('.' || regexp_extract(regexp_extract(u.normal, '[^/]*$'), '\.([^.]*)$', 1), '?', 1)
                   ELSE '' END AS path
    FROM faces WHERE u IS NOT NULL
),
fetched AS (
    SELECT DISTINCT ON (print_id, path) print_id, path, url, attempted_at
    FROM fetch_log WHERE outcome = 'fetched' AND url IS NOT NULL
    ORDER BY print_id, path, attempted_at DESC, attempt_id DESC
)
SELECT t.print_id, t.face_index, t.path, f.url AS fetched_url, t.url AS current_url, f.attempted_at AS fetched_at
FROM targets t JOIN fetched f ON t.print_id = f.print_id AND t.path = f.path
WHERE t.url <> f.url AND t.path IN (SELECT path FROM image_files)
