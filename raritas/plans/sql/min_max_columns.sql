-- Numeric features as (x - min) / (max - min); a constant column gives 0.
WITH kept AS (
    SELECT meta_id, cmc, collector_number, year, text_length, subtypes,
           coalesce(split_part(image_paths, ';', 1), '') AS image_path,
           CASE WHEN colors IS NULL OR colors = '' THEN []::VARCHAR[] ELSE string_split(colors, ',') END AS l_color,
           CASE WHEN color_identity IS NULL OR color_identity = '' THEN []::VARCHAR[] ELSE string_split(color_identity, ',') END AS l_color_identity,
           CASE WHEN types IS NULL OR types = '' THEN []::VARCHAR[] ELSE string_split(types, ',') END AS l_type,
           CASE WHEN supertypes IS NULL OR supertypes = '' THEN []::VARCHAR[] ELSE string_split(supertypes, ',') END AS l_supertype,
           CASE rarity WHEN 'common' THEN 0 WHEN 'uncommon' THEN 1 WHEN 'rare' THEN 2
                       WHEN 'mythic' THEN 3 WHEN 'special' THEN 4 WHEN 'bonus' THEN 5 END AS rarity_numeric
    FROM card_metadata
    WHERE cmc <= 20 AND NOT isnan(cmc) AND coalesce(split_part(image_paths, ';', 1), '') <> ''
      AND year IS NOT NULL AND rarity IS NOT NULL
),
n AS (SELECT count(*) AS n FROM kept),
numeric_long AS (
    SELECT meta_id, 'cmc' AS col, cmc AS v FROM kept
    UNION ALL SELECT meta_id, 'num_colors', CAST(len(l_color) AS DOUBLE) FROM kept
    UNION ALL SELECT meta_id, 'text_length', CAST(text_length AS DOUBLE) FROM kept
    UNION ALL SELECT meta_id, 'year', CAST(year AS DOUBLE) FROM kept
    UNION ALL SELECT meta_id, 'num_types', CAST(len(l_type) AS DOUBLE) FROM kept
    UNION ALL SELECT meta_id, 'num_supertypes', CAST(len(l_supertype) AS DOUBLE) FROM kept
    UNION ALL SELECT meta_id, 'rarity_numeric', CAST(rarity_numeric AS DOUBLE) FROM kept
),
tok AS (
    SELECT meta_id, 'color' AS family, 1 AS fam_rank, unnest(l_color) AS token FROM kept
    UNION ALL SELECT meta_id, 'color_identity', 2, unnest(l_color_identity) FROM kept
    UNION ALL SELECT meta_id, 'type', 3, unnest(l_type) FROM kept
    UNION ALL SELECT meta_id, 'supertype', 4, unnest(l_supertype) FROM kept
),
vocab AS (
    SELECT family, min(fam_rank) AS fam_rank, lower(token) AS folded, min(token) AS token
    FROM tok GROUP BY family, lower(token)
),
holds AS (SELECT DISTINCT meta_id, family, lower(token) AS folded FROM tok),
token_ones AS (
    SELECT v.family || '_' || v.token AS col, count(h.meta_id) AS ones
    FROM vocab v LEFT JOIN holds h ON h.family = v.family AND h.folded = v.folded
    GROUP BY v.family, v.token
),
wide AS (
    SELECT meta_id, cmc, CAST(len(l_color) AS DOUBLE) AS num_colors, CAST(text_length AS DOUBLE) AS text_length,
           CAST(year AS DOUBLE) AS year, CAST(len(l_type) AS DOUBLE) AS num_types FROM kept
)
SELECT meta_id,
       CASE WHEN max(cmc) OVER () > min(cmc) OVER () THEN (cmc - min(cmc) OVER ()) / (max(cmc) OVER () - min(cmc) OVER ()) ELSE 0.0 END AS cmc,
       CASE WHEN max(num_colors) OVER () > min(num_colors) OVER () THEN (num_colors - min(num_colors) OVER ()) / (max(num_colors) OVER () - min(num_colors) OVER ()) ELSE 0.0 END AS num_colors,
       CASE WHEN max(text_length) OVER () > min(text_length) OVER () THEN (text_length - min(text_length) OVER ()) / (max(text_length) OVER () - min(text_length) OVER ()) ELSE 0.0 END AS text_length,
       CASE WHEN max(year) OVER () > min(year) OVER () THEN (year - min(year) OVER ()) / (max(year) OVER () - min(year) OVER ()) ELSE 0.0 END AS year,
       CASE WHEN max(num_types) OVER () > min(num_types) OVER () THEN (num_types - min(num_types) OVER ()) / (max(num_types) OVER () - min(num_types) OVER ()) ELSE 0.0 END AS num_types
FROM wide
