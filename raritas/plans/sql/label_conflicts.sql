-- Groups of cards with equal model features and different rarities.
WITH kept AS (
    SELECT meta_id, CASE WHEN cmc = 0 THEN 0 ELSE cmc END AS cmc, year, text_length,
           CASE WHEN colors IS NULL OR colors = '' THEN []::VARCHAR[] ELSE string_split(colors, ',') END AS c,
           CASE WHEN color_identity IS NULL OR color_identity = '' THEN []::VARCHAR[] ELSE string_split(color_identity, ',') END AS i,
           CASE WHEN types IS NULL OR types = '' THEN []::VARCHAR[] ELSE string_split(types, ',') END AS t,
           CASE WHEN supertypes IS NULL OR supertypes = '' THEN []::VARCHAR[] ELSE string_split(supertypes, ',') END AS s,
           CASE rarity WHEN 'common' THEN 0 WHEN 'uncommon' THEN 1 WHEN 'rare' THEN 2
                       WHEN 'mythic' THEN 3 WHEN 'special' THEN 4 WHEN 'bonus' THEN 5 END AS code
    FROM card_metadata
    WHERE cmc <= 20 AND NOT isnan(cmc) AND coalesce(split_part(image_paths, ';', 1), '') <> '' AND year IS NOT NULL AND rarity IS NOT NULL
),
g AS (
    SELECT min(meta_id) AS first_meta_id, count(*) AS rows,
           [count(*) FILTER (WHERE code = 0), count(*) FILTER (WHERE code = 1), count(*) FILTER (WHERE code = 2),
            count(*) FILTER (WHERE code = 3), count(*) FILTER (WHERE code = 4), count(*) FILTER (WHERE code = 5)] AS class_rows
    FROM kept WHERE code IS NOT NULL
    GROUP BY cmc, len(c), year, len(t), text_length, len(s), list_sort(list_distinct(list_transform(c, lambda x: lower(x)))),
             list_sort(list_distinct(list_transform(i, lambda x: lower(x)))), list_sort(list_distinct(list_transform(t, lambda x: lower(x)))),
             list_sort(list_distinct(list_transform(s, lambda x: lower(x))))
)
SELECT first_meta_id, rows, class_rows, CAST(list_position(class_rows, list_max(class_rows)) - 1 AS INTEGER) AS best_code
FROM g WHERE list_max(class_rows) < rows
