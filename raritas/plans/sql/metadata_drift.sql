-- Change in missing share, distinct values and quartiles of each column between two landings.
WITH before AS (
    SELECT 'image_paths' AS column_name, 1 - count(image_paths) / nullif(count(*), 0) AS missing, count(DISTINCT image_paths) AS n, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75 FROM earlier_metadata UNION ALL
    SELECT 'cmc' AS column_name, 1 - count(CASE WHEN NOT isnan(cmc) THEN cmc END) / nullif(count(*), 0) AS missing, count(DISTINCT CASE WHEN NOT isnan(cmc) THEN cmc END) AS n, quantile_cont(CAST(CASE WHEN NOT isnan(cmc) THEN cmc END AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(CASE WHEN NOT isnan(cmc) THEN cmc END AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(CASE WHEN NOT isnan(cmc) THEN cmc END AS DOUBLE), 0.75) AS q75 FROM earlier_metadata UNION ALL
    SELECT 'collector_number' AS column_name, 1 - count(collector_number) / nullif(count(*), 0) AS missing, count(DISTINCT collector_number) AS n, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75 FROM earlier_metadata UNION ALL
    SELECT 'num_colors' AS column_name, 1 - count(num_colors) / nullif(count(*), 0) AS missing, count(DISTINCT num_colors) AS n, quantile_cont(CAST(num_colors AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(num_colors AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(num_colors AS DOUBLE), 0.75) AS q75 FROM earlier_metadata UNION ALL
    SELECT 'colors' AS column_name, 1 - count(colors) / nullif(count(*), 0) AS missing, count(DISTINCT colors) AS n, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75 FROM earlier_metadata UNION ALL
    SELECT 'year' AS column_name, 1 - count(year) / nullif(count(*), 0) AS missing, count(DISTINCT year) AS n, quantile_cont(CAST(year AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(year AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(year AS DOUBLE), 0.75) AS q75 FROM earlier_metadata UNION ALL
    SELECT 'num_types' AS column_name, 1 - count(num_types) / nullif(count(*), 0) AS missing, count(DISTINCT num_types) AS n, quantile_cont(CAST(num_types AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(num_types AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(num_types AS DOUBLE), 0.75) AS q75 FROM earlier_metadata UNION ALL
    SELECT 'text_length' AS column_name, 1 - count(text_length) / nullif(count(*), 0) AS missing, count(DISTINCT text_length) AS n, quantile_cont(CAST(text_length AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(text_length AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(text_length AS DOUBLE), 0.75) AS q75 FROM earlier_metadata UNION ALL
    SELECT 'color_identity' AS column_name, 1 - count(color_identity) / nullif(count(*), 0) AS missing, count(DISTINCT color_identity) AS n, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75 FROM earlier_metadata UNION ALL
    SELECT 'rarity' AS column_name, 1 - count(rarity) / nullif(count(*), 0) AS missing, count(DISTINCT rarity) AS n, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75 FROM earlier_metadata UNION ALL
    SELECT 'supertypes' AS column_name, 1 - count(supertypes) / nullif(count(*), 0) AS missing, count(DISTINCT supertypes) AS n, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75 FROM earlier_metadata UNION ALL
    SELECT 'types' AS column_name, 1 - count(types) / nullif(count(*), 0) AS missing, count(DISTINCT types) AS n, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75 FROM earlier_metadata UNION ALL
    SELECT 'subtypes' AS column_name, 1 - count(subtypes) / nullif(count(*), 0) AS missing, count(DISTINCT subtypes) AS n, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75 FROM earlier_metadata
),
after AS (
    SELECT 'image_paths' AS column_name, 1 - count(image_paths) / nullif(count(*), 0) AS missing, count(DISTINCT image_paths) AS n, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75 FROM card_metadata UNION ALL
    SELECT 'cmc' AS column_name, 1 - count(CASE WHEN NOT isnan(cmc) THEN cmc END) / nullif(count(*), 0) AS missing, count(DISTINCT CASE WHEN NOT isnan(cmc) THEN cmc END) AS n, quantile_cont(CAST(CASE WHEN NOT isnan(cmc) THEN cmc END AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(CASE WHEN NOT isnan(cmc) THEN cmc END AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(CASE WHEN NOT isnan(cmc) THEN cmc END AS DOUBLE), 0.75) AS q75 FROM card_metadata UNION ALL
    SELECT 'collector_number' AS column_name, 1 - count(collector_number) / nullif(count(*), 0) AS missing, count(DISTINCT collector_number) AS n, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75 FROM card_metadata UNION ALL
    SELECT 'num_colors' AS column_name, 1 - count(num_colors) / nullif(count(*), 0) AS missing, count(DISTINCT num_colors) AS n, quantile_cont(CAST(num_colors AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(num_colors AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(num_colors AS DOUBLE), 0.75) AS q75 FROM card_metadata UNION ALL
    SELECT 'colors' AS column_name, 1 - count(colors) / nullif(count(*), 0) AS missing, count(DISTINCT colors) AS n, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75 FROM card_metadata UNION ALL
    SELECT 'year' AS column_name, 1 - count(year) / nullif(count(*), 0) AS missing, count(DISTINCT year) AS n, quantile_cont(CAST(year AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(year AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(year AS DOUBLE), 0.75) AS q75 FROM card_metadata UNION ALL
    SELECT 'num_types' AS column_name, 1 - count(num_types) / nullif(count(*), 0) AS missing, count(DISTINCT num_types) AS n, quantile_cont(CAST(num_types AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(num_types AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(num_types AS DOUBLE), 0.75) AS q75 FROM card_metadata UNION ALL
    SELECT 'text_length' AS column_name, 1 - count(text_length) / nullif(count(*), 0) AS missing, count(DISTINCT text_length) AS n, quantile_cont(CAST(text_length AS DOUBLE), 0.25) AS q25, quantile_cont(CAST(text_length AS DOUBLE), 0.5) AS q50, quantile_cont(CAST(text_length AS DOUBLE), 0.75) AS q75 FROM card_metadata UNION ALL
    SELECT 'color_identity' AS column_name, 1 - count(color_identity) / nullif(count(*), 0) AS missing, count(DISTINCT color_identity) AS n, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75 FROM card_metadata UNION ALL
    SELECT 'rarity' AS column_name, 1 - count(rarity) / nullif(count(*), 0) AS missing, count(DISTINCT rarity) AS n, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75 FROM card_metadata UNION ALL
    SELECT 'supertypes' AS column_name, 1 - count(supertypes) / nullif(count(*), 0) AS missing, count(DISTINCT supertypes) AS n, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75 FROM card_metadata UNION ALL
    SELECT 'types' AS column_name, 1 - count(types) / nullif(count(*), 0) AS missing, count(DISTINCT types) AS n, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75 FROM card_metadata UNION ALL
    SELECT 'subtypes' AS column_name, 1 - count(subtypes) / nullif(count(*), 0) AS missing, count(DISTINCT subtypes) AS n, CAST(NULL AS DOUBLE) AS q25, CAST(NULL AS DOUBLE) AS q50, CAST(NULL AS DOUBLE) AS q75 FROM card_metadata
)
SELECT column_name, a.missing - b.missing AS missing_change, a.n - b.n AS distinct_change,
       a.q25 - b.q25 AS q25_change, a.q50 - b.q50 AS q50_change, a.q75 - b.q75 AS q75_change
FROM after a JOIN before b USING (column_name)
