-- Groups of rows equal in every column but meta_id: smallest meta_id and size.
SELECT min(meta_id) AS meta_id, CAST(count(*) AS BIGINT) AS copies
FROM card_metadata
GROUP BY image_paths, cmc, collector_number, num_colors, colors, year, num_types,
         text_length, color_identity, rarity, supertypes, types, subtypes
