-- Errors of each model version by traits of the scored cards.
WITH kept AS (
    SELECT meta_id, cmc, year,
           CASE WHEN colors IS NULL OR colors = '' THEN []::VARCHAR[] ELSE string_split(colors, ',') END AS l_color,
           CASE WHEN types IS NULL OR types = '' THEN []::VARCHAR[] ELSE string_split(types, ',') END AS l_type,
           CASE WHEN supertypes IS NULL OR supertypes = '' THEN []::VARCHAR[] ELSE string_split(supertypes, ',') END AS l_supertype
    FROM card_metadata
    WHERE cmc <= 20 AND NOT isnan(cmc) AND coalesce(split_part(image_paths, ';', 1), '') <> ''
      AND year IS NOT NULL AND rarity IS NOT NULL
),
tokens AS (
    SELECT meta_id, 'color' AS trait, unnest(l_color) AS token FROM kept
    UNION ALL SELECT meta_id, 'type', unnest(l_type) FROM kept
    UNION ALL SELECT meta_id, 'supertype', unnest(l_supertype) FROM kept
),
spelt AS (SELECT meta_id, trait, min(token) OVER (PARTITION BY trait, lower(token)) AS value FROM tokens),
traits AS (
    SELECT DISTINCT meta_id, trait, value FROM spelt
    UNION ALL SELECT meta_id, 'all', 'all' FROM kept
    UNION ALL SELECT meta_id, 'year', CAST(year AS VARCHAR) FROM kept
    UNION ALL SELECT meta_id, 'num_colors', CAST(len(l_color) AS VARCHAR) FROM kept
    UNION ALL SELECT meta_id, 'cost', CAST(CAST(trunc(cmc) AS BIGINT) AS VARCHAR) FROM kept WHERE NOT isinf(cmc)
),
scores AS (
    SELECT DISTINCT ON (meta_id, model_version) meta_id, model_version, rarity_true, rarity_pred
    FROM scored_cards ORDER BY meta_id, model_version, scored_at DESC
)
SELECT model_version, trait, value, count(*) AS cards, count(*) FILTER (WHERE rarity_pred <> rarity_true) AS errors,
       avg(CAST(rarity_pred <> rarity_true AS INTEGER)) AS error_rate, avg(rarity_pred - rarity_true) AS bias
FROM scores JOIN traits USING (meta_id)
WHERE rarity_true IS NOT NULL
GROUP BY ALL
