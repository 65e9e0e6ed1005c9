-- Distinct non-missing values per metadata column.
SELECT column_name, CAST(d AS BIGINT) AS distinct_values FROM (SELECT
    count(DISTINCT meta_id) AS meta_id, count(DISTINCT image_paths) AS image_paths,
    count(DISTINCT CASE WHEN NOT isnan(cmc) THEN cmc END) AS cmc,
    count(DISTINCT collector_number) AS collector_number, count(DISTINCT num_colors) AS num_colors,
    count(DISTINCT colors) AS colors, count(DISTINCT year) AS year,
    count(DISTINCT num_types) AS num_types, count(DISTINCT text_length) AS text_length,
    count(DISTINCT color_identity) AS color_identity, count(DISTINCT rarity) AS rarity,
    count(DISTINCT supertypes) AS supertypes, count(DISTINCT types) AS types,
    count(DISTINCT subtypes) AS subtypes
FROM card_metadata) UNPIVOT (d FOR column_name IN (COLUMNS(*)))
