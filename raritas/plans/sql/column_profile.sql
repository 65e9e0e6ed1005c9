-- Per feature column: missing, distinct and zero counts, their shares and the alerts.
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
feat AS (
    SELECT meta_id, cmc, collector_number, CAST(len(l_color) AS INTEGER) AS num_colors, year,
           CAST(len(l_type) AS INTEGER) AS num_types, text_length, subtypes, image_path,
           CAST(len(l_supertype) AS INTEGER) AS num_supertypes, rarity_numeric
    FROM kept
),
base_long AS (
    SELECT 'meta_id' AS col, CAST(meta_id AS VARCHAR) AS s, CAST(meta_id AS DOUBLE) AS d, true AS num FROM feat
    UNION ALL SELECT 'cmc', CAST(cmc AS VARCHAR), cmc, true FROM feat
    UNION ALL SELECT 'collector_number', collector_number, NULL, false FROM feat
    UNION ALL SELECT 'num_colors', CAST(num_colors AS VARCHAR), num_colors, true FROM feat
    UNION ALL SELECT 'year', CAST(year AS VARCHAR), year, true FROM feat
    UNION ALL SELECT 'num_types', CAST(num_types AS VARCHAR), num_types, true FROM feat
    UNION ALL SELECT 'text_length', CAST(text_length AS VARCHAR), text_length, true FROM feat
    UNION ALL SELECT 'subtypes', subtypes, NULL, false FROM feat
    UNION ALL SELECT 'image_path', image_path, NULL, false FROM feat
    UNION ALL SELECT 'num_supertypes', CAST(num_supertypes AS VARCHAR), num_supertypes, true FROM feat
    UNION ALL SELECT 'rarity_numeric', CAST(rarity_numeric AS VARCHAR), rarity_numeric, true FROM feat
),
base AS (
    SELECT col, count(*) FILTER (WHERE s IS NULL) AS missing, count(DISTINCT s) AS dist,
           CASE WHEN bool_or(num) THEN count(*) FILTER (WHERE d = 0) END AS zeros, NULL::BIGINT AS ones
    FROM base_long GROUP BY col
),
tokens AS (
    SELECT col, 0 AS missing,
           CAST(ones > 0 AS BIGINT) + CAST((SELECT n FROM n) - ones > 0 AS BIGINT) AS dist,
           (SELECT n FROM n) - ones AS zeros, ones
    FROM token_ones
),
counts AS (SELECT * FROM base UNION ALL SELECT * FROM tokens),
shares AS (
    SELECT col, (SELECT n FROM n) AS rows, missing, dist, zeros, ones,
           missing * 100.0 / (SELECT n FROM n) AS missing_pct, zeros * 100.0 / (SELECT n FROM n) AS zeros_pct
    FROM counts
)
SELECT col AS column_name, CAST(rows AS BIGINT) AS rows, CAST(missing AS BIGINT) AS missing, missing_pct,
       CAST(dist AS BIGINT) AS distinct, CAST(zeros AS BIGINT) AS zeros, zeros_pct,
       list_sort(list_filter([
           CASE WHEN dist = 1 THEN 'constant' END,
           CASE WHEN missing > 0 THEN 'missing' END,
           CASE WHEN dist = rows - missing AND dist > 1 THEN 'unique' END,
           CASE WHEN zeros_pct > 10 THEN 'zeros' END,
           CASE WHEN ones * 100.0 / rows < 5 THEN 'imbalance' END], lambda x: x IS NOT NULL)) AS alerts
FROM shares
