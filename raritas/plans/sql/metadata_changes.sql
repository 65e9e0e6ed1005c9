-- Cards added, removed or changed between two landings, with the columns that differ.
SELECT coalesce(a.meta_id, b.meta_id) AS meta_id,
       CASE WHEN b.meta_id IS NULL THEN 'added' WHEN a.meta_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN a.meta_id IS NULL OR b.meta_id IS NULL THEN []::VARCHAR[] ELSE list_filter([
           CASE WHEN a.image_paths IS DISTINCT FROM b.image_paths THEN 'image_paths' END,
           CASE WHEN a.cmc IS DISTINCT FROM b.cmc THEN 'cmc' END,
           CASE WHEN a.collector_number IS DISTINCT FROM b.collector_number THEN 'collector_number' END,
           CASE WHEN a.num_colors IS DISTINCT FROM b.num_colors THEN 'num_colors' END,
           CASE WHEN a.colors IS DISTINCT FROM b.colors THEN 'colors' END,
           CASE WHEN a.year IS DISTINCT FROM b.year THEN 'year' END,
           CASE WHEN a.num_types IS DISTINCT FROM b.num_types THEN 'num_types' END,
           CASE WHEN a.text_length IS DISTINCT FROM b.text_length THEN 'text_length' END,
           CASE WHEN a.color_identity IS DISTINCT FROM b.color_identity THEN 'color_identity' END,
           CASE WHEN a.rarity IS DISTINCT FROM b.rarity THEN 'rarity' END,
           CASE WHEN a.supertypes IS DISTINCT FROM b.supertypes THEN 'supertypes' END,
           CASE WHEN a.types IS DISTINCT FROM b.types THEN 'types' END,
           CASE WHEN a.subtypes IS DISTINCT FROM b.subtypes THEN 'subtypes' END], lambda x: x IS NOT NULL) END AS changed_columns
FROM card_metadata a FULL JOIN earlier_metadata b ON a.meta_id = b.meta_id
WHERE a.meta_id IS NULL OR b.meta_id IS NULL OR len(changed_columns) > 0
