-- Pearson correlation of every ordered pair of feature columns (numeric and
-- token columns), over rows where both are present; null when undefined.
WITH kept AS (
    SELECT meta_id, cmc, year, text_length,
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
tok AS (
    SELECT meta_id, 'color' AS family, unnest(l_color) AS token FROM kept
    UNION ALL SELECT meta_id, 'color_identity', unnest(l_color_identity) FROM kept
    UNION ALL SELECT meta_id, 'type', unnest(l_type) FROM kept
    UNION ALL SELECT meta_id, 'supertype', unnest(l_supertype) FROM kept
),
vocab AS (SELECT family, lower(token) AS folded, min(token) AS token FROM tok GROUP BY family, lower(token)),
numeric_long AS (
    SELECT meta_id, 'cmc' AS col, cmc AS v FROM kept
    UNION ALL SELECT meta_id, 'num_colors', CAST(len(l_color) AS DOUBLE) FROM kept
    UNION ALL SELECT meta_id, 'text_length', CAST(text_length AS DOUBLE) FROM kept
    UNION ALL SELECT meta_id, 'year', CAST(year AS DOUBLE) FROM kept
    UNION ALL SELECT meta_id, 'num_types', CAST(len(l_type) AS DOUBLE) FROM kept
    UNION ALL SELECT meta_id, 'num_supertypes', CAST(len(l_supertype) AS DOUBLE) FROM kept
    UNION ALL SELECT meta_id, 'rarity_numeric', CAST(rarity_numeric AS DOUBLE) FROM kept
),
holds AS (SELECT DISTINCT meta_id, family, lower(token) AS folded FROM tok),
token_long AS (
    SELECT k.meta_id, v.family || '_' || v.token AS col,
           CASE WHEN h.meta_id IS NULL THEN 0.0 ELSE 1.0 END AS v
    FROM kept k CROSS JOIN vocab v
    LEFT JOIN holds h ON h.meta_id = k.meta_id AND h.family = v.family AND h.folded = v.folded
),
longf AS (SELECT * FROM numeric_long UNION ALL SELECT * FROM token_long),
pairs AS (
    SELECT a.col AS col_a, b.col AS col_b, count(*) AS n,
           regr_sxx(a.v, b.v) AS sbb, regr_syy(a.v, b.v) AS saa, regr_sxy(a.v, b.v) AS sab
    FROM longf a JOIN longf b ON a.meta_id = b.meta_id
    WHERE a.v IS NOT NULL AND b.v IS NOT NULL
    GROUP BY a.col, b.col
)
SELECT col_a, col_b,
       CASE WHEN n < 2 OR saa <= 1e-12 OR sbb <= 1e-12 THEN NULL
            WHEN col_a = col_b THEN 1.0
            ELSE greatest(-1.0, least(1.0, sab / sqrt(saa * sbb))) END AS r
FROM pairs
