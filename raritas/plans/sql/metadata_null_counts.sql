-- Missing values (null, or NaN for cmc) per metadata column, with percent.
WITH n AS (SELECT count(*) AS n FROM card_metadata),
m AS (
    SELECT * FROM (SELECT
        count(*) FILTER (WHERE meta_id IS NULL) AS meta_id,
        count(*) FILTER (WHERE image_paths IS NULL) AS image_paths,
        count(*) FILTER (WHERE cmc IS NULL OR isnan(cmc)) AS cmc,
        count(*) FILTER (WHERE collector_number IS NULL) AS collector_number,
        count(*) FILTER (WHERE num_colors IS NULL) AS num_colors,
        count(*) FILTER (WHERE colors IS NULL) AS colors,
        count(*) FILTER (WHERE year IS NULL) AS year,
        count(*) FILTER (WHERE num_types IS NULL) AS num_types,
        count(*) FILTER (WHERE text_length IS NULL) AS text_length,
        count(*) FILTER (WHERE color_identity IS NULL) AS color_identity,
        count(*) FILTER (WHERE rarity IS NULL) AS rarity,
        count(*) FILTER (WHERE supertypes IS NULL) AS supertypes,
        count(*) FILTER (WHERE types IS NULL) AS types,
        count(*) FILTER (WHERE subtypes IS NULL) AS subtypes
    FROM card_metadata) UNPIVOT (missing FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, CAST(missing AS BIGINT) AS missing,
       CASE WHEN n > 0 THEN missing * 100.0 / n END AS pct
FROM m, n
