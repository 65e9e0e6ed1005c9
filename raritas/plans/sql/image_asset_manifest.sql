-- Every image a latest eligible named printing needs, or why it cannot be fetched.
WITH latest AS (
    SELECT * FROM card_printings
    QUALIFY row_number() OVER (PARTITION BY print_id ORDER BY updated_at DESC, landed_at DESC) = 1
),
eligible AS (
    SELECT * FROM latest WHERE lang = 'en' AND (layout IS NULL OR layout <> 'art_series')
),
named AS (SELECT * FROM eligible WHERE name IS NOT NULL),
faces AS (
    SELECT print_id, name, "set", collector_number, 0 AS face_index, NULL::VARCHAR AS face_name,
           image_uris AS u, NULL::VARCHAR AS failure
    FROM named WHERE image_uris IS NOT NULL
    UNION ALL
    SELECT print_id, name, "set", collector_number, i AS face_index,
           coalesce(f.name, 'face' || CAST(i AS VARCHAR)) AS face_name, f.image_uris AS u, NULL::VARCHAR
    FROM (SELECT *, unnest(card_faces) AS f, generate_subscripts(card_faces, 1) AS i
          FROM named WHERE image_uris IS NULL AND card_faces IS NOT NULL)
    UNION ALL
    SELECT print_id, name, "set", collector_number, 0, NULL::VARCHAR, NULL, 'no_source'
    FROM named WHERE image_uris IS NULL AND card_faces IS NULL
),
mani AS (
    SELECT print_id, CAST(face_index AS INTEGER) AS face_index, face_name,
           CASE WHEN u IS NULL THEN NULL WHEN u.small IS NOT NULL THEN 'small'
                WHEN u.normal IS NOT NULL THEN 'normal' WHEN u.large IS NOT NULL THEN 'large' END AS image_size,
           CASE WHEN u IS NOT NULL THEN coalesce(u.small, u.normal, u.large) END AS url,
           CASE WHEN u IS NOT NULL THEN
                rtrim(regexp_replace(name, '[^\p{L}\p{N} _\-★]', '', 'g'), ' ') || '/'
                || coalesce("set", 'unknown_set') || '_' || coalesce(collector_number, 'unknown_number')
                || CASE WHEN face_name IS NOT NULL
                        THEN '_' || rtrim(regexp_replace(face_name, '[^\p{L}\p{N} _\-★]', '', 'g'), ' ')
                        ELSE '' END
                || CASE WHEN u.normal IS NULL THEN '.jpg'
                        WHEN contains(regexp_extract(u.normal, '[^/]*$'), '.')
                        THEN split_part('.' || regexp_extract(regexp_extract(u.normal, '[^/]*$'), '\.([^.]*)$', 1), '?', 1)
                        ELSE '' END
           END AS path,
           coalesce(failure, CASE WHEN u IS NULL THEN 'no_face_uris' END,
                    CASE WHEN coalesce(u.small, u.normal, u.large) IS NULL THEN 'no_size' END) AS failure
    FROM faces
)
SELECT * FROM mani
