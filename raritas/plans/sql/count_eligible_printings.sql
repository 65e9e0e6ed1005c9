-- Raw records, distinct printings, eligible printings and eligible ones with faces.
WITH latest AS (
    SELECT * FROM card_printings
    QUALIFY row_number() OVER (PARTITION BY print_id ORDER BY updated_at DESC, landed_at DESC) = 1
)
SELECT CAST((SELECT count(*) FROM card_printings) AS BIGINT) AS records,
       CAST(count(*) AS BIGINT) AS printings,
       CAST(count(*) FILTER (WHERE lang = 'en' AND (layout IS NULL OR layout <> 'art_series')) AS BIGINT) AS eligible,
       CAST(count(*) FILTER (WHERE lang = 'en' AND (layout IS NULL OR layout <> 'art_series')
                              AND image_uris IS NULL AND card_faces IS NOT NULL) AS BIGINT) AS with_faces
FROM latest
