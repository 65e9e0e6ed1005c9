-- Token vocabulary: family, canonical token, column name, 1-based position.
WITH kept AS (
    SELECT meta_id, cmc, collector_number, year, text_length, subtypes, image_paths,
           coalesce(split_part(image_paths, ';', 1), '') AS image_path,
           CASE WHEN colors IS NULL OR colors = '' THEN []::VARCHAR[] ELSE string_split(colors, ',') END AS l_color,
           CASE WHEN color_identity IS NULL OR color_identity = '' THEN []::VARCHAR[] ELSE string_split(color_identity, ',') END AS l_color_identity,
           CASE WHEN types IS NULL OR types = '' THEN []::VARCHAR[] ELSE string_split(types, ',') END AS l_type,
           CASE WHEN supertypes IS NULL OR supertypes = '' THEN []::VARCHAR[] ELSE string_split(supertypes, ',') END AS l_supertype,
           CASE rarity WHEN 'common' THEN 0 WHEN 'uncommon' THEN 1 WHEN 'rare' THEN 2
                       WHEN 'mythic' THEN 3 WHEN 'special' THEN 4 WHEN 'bonus' THEN 5 END AS rarity_numeric
    FROM card_metadata
    WHERE cmc <= 20 AND NOT isnan(cmc)
      AND coalesce(split_part(image_paths, ';', 1), '') <> ''
      AND year IS NOT NULL AND rarity IS NOT NULL
),
feat AS (
    SELECT meta_id, cmc, collector_number, CAST(len(l_color) AS INTEGER) AS num_colors, year,
           CAST(len(l_type) AS INTEGER) AS num_types, text_length, subtypes, image_path,
           CAST(len(l_supertype) AS INTEGER) AS num_supertypes, CAST(rarity_numeric AS INTEGER) AS rarity_numeric,
           l_color, l_color_identity, l_type, l_supertype
    FROM kept
),
tok AS (
    SELECT meta_id, 'color' AS family, 1 AS fam_rank, unnest(l_color) AS token FROM feat
    UNION ALL SELECT meta_id, 'color_identity', 2, unnest(l_color_identity) FROM feat
    UNION ALL SELECT meta_id, 'type', 3, unnest(l_type) FROM feat
    UNION ALL SELECT meta_id, 'supertype', 4, unnest(l_supertype) FROM feat
),
vocab AS (
    SELECT family, min(fam_rank) AS fam_rank, lower(token) AS folded, min(token) AS token
    FROM tok GROUP BY family, lower(token)
)
SELECT family, token, family || '_' || token AS column_name,
       CAST(row_number() OVER (ORDER BY fam_rank, token) AS INTEGER) AS position
FROM vocab
