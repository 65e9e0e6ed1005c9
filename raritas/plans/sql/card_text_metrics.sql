-- Release year, rules-text words, head pieces and colour count per latest printing.
WITH latest AS (
    SELECT * FROM card_printings
    QUALIFY row_number() OVER (PARTITION BY print_id ORDER BY updated_at DESC, landed_at DESC) = 1
)
SELECT print_id,
       CASE WHEN regexp_full_match(substr(coalesce(released_at, '2000-01-01'), 1, 4), '[0-9]{4}')
            THEN CAST(substr(coalesce(released_at, '2000-01-01'), 1, 4) AS INTEGER) END AS year,
       CAST(coalesce(len(regexp_extract_all(oracle_text,
            '[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')), 0) AS INTEGER) AS text_length,
       CAST(len(string_split(regexp_replace(split_part(coalesce(type_line, ''), '—', 1),
            '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),
            ' ')) AS INTEGER) AS num_types,
       CAST(coalesce(len(colors), 0) AS INTEGER) AS num_colors
FROM latest
