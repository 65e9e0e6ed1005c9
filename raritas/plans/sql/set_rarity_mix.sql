-- Current eligible printings per set and rarity class, with the class share of the set.
WITH latest AS (
    SELECT * FROM card_printings
    QUALIFY row_number() OVER (PARTITION BY print_id ORDER BY updated_at DESC, landed_at DESC) = 1
),
eligible AS (SELECT * FROM latest WHERE lang = 'en' AND (layout IS NULL OR layout <> 'art_series')),
counts AS (
    SELECT "set",
           CAST(CASE rarity WHEN 'common' THEN 0 WHEN 'uncommon' THEN 1 WHEN 'rare' THEN 2
                WHEN 'mythic' THEN 3 WHEN 'special' THEN 4 WHEN 'bonus' THEN 5 END AS INTEGER) AS rarity_numeric,
           CAST(count(*) AS BIGINT) AS printings
    FROM eligible GROUP BY 1, 2
)
SELECT "set", rarity_numeric, printings, printings / sum(printings) OVER (PARTITION BY "set") AS share
FROM counts
