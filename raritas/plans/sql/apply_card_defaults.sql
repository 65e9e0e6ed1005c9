-- Raw rows with absent fields filled by the catalog defaults.
SELECT print_id, updated_at, landed_at, name, coalesce(lang, '') AS lang, coalesce(layout, '') AS layout,
       coalesce("set", 'unknown_set') AS "set", coalesce(collector_number, 'unknown_number') AS collector_number,
       coalesce(cmc, 0.0) AS cmc, coalesce(colors, []::VARCHAR[]) AS colors,
       coalesce(color_identity, []::VARCHAR[]) AS color_identity,
       coalesce(released_at, '2000-01-01') AS released_at, coalesce(type_line, '') AS type_line,
       coalesce(oracle_text, '') AS oracle_text, coalesce(rarity, '') AS rarity
FROM card_printings
