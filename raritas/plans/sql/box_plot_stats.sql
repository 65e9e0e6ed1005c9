-- Quartiles, 1.5 IQR fences, whiskers and outlier counts of cost, colours and text length.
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
q AS (
    SELECT col, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM numeric_long WHERE col IN ('cmc', 'num_colors', 'text_length') AND v IS NOT NULL GROUP BY col
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
w AS (
    SELECT f.col, min(l.v) FILTER (WHERE l.v >= f.lo) AS wl, max(l.v) FILTER (WHERE l.v <= f.hi) AS wh,
           count(*) FILTER (WHERE l.v < f.lo OR l.v > f.hi) AS outliers
    FROM f JOIN numeric_long l ON l.col = f.col AND l.v IS NOT NULL GROUP BY f.col
)
SELECT f.col AS column_name, q1, median, q3, lo AS lo_fence, hi AS hi_fence,
       CASE WHEN wl IS NULL OR wl > q1 THEN q1 ELSE wl END AS whisker_lo,
       CASE WHEN wh IS NULL OR wh < q3 THEN q3 ELSE wh END AS whisker_hi,
       CAST(outliers AS BIGINT) AS outliers
FROM f JOIN w ON w.col = f.col
