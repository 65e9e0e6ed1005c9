-- Five folds of the train rows, by rank inside the class in seeded hash order.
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
labelled AS (SELECT * FROM feat WHERE rarity_numeric IS NOT NULL),
counts AS (SELECT rarity_numeric AS c, count(*) AS n_c FROM labelled GROUP BY 1),
tot AS (SELECT sum(n_c) AS n, sum(n_c) - (3 * sum(n_c) + 9) // 10 AS n_train FROM counts),
q AS (SELECT c, n_c, n, n_train, (n_c * n_train) // n AS base, (n_c * n_train) % n AS rem FROM counts, tot),
q2 AS (SELECT *, row_number() OVER (ORDER BY rem DESC, c) AS rr, n_train - sum(base) OVER () AS spare FROM q),
quotas AS (SELECT c, base + CASE WHEN rr <= spare THEN 1 ELSE 0 END AS quota FROM q2),
ranked AS (
    SELECT l.*, row_number() OVER (PARTITION BY rarity_numeric
                                   ORDER BY md5('42:' || CAST(meta_id AS VARCHAR)), meta_id) AS rk
    FROM labelled l
),
split AS (
    SELECT r.*, CASE WHEN rk <= quota THEN 'train' ELSE 'test' END AS split
    FROM ranked r JOIN quotas ON c = r.rarity_numeric
)
SELECT meta_id, rarity_numeric, CAST((rk - 1) % 5 AS INTEGER) AS fold FROM split WHERE split = 'train'
