-- The train sheet without incomplete or repeated rows, numeric columns in [0, 1].
WITH hdr AS (
    SELECT sheet, arg_min(cells, row_num) AS header, min(row_num) AS header_row FROM sheet_rows GROUP BY sheet
),
cells AS (
    SELECT g.cells, h.header FROM sheet_rows g JOIN hdr h ON h.sheet = g.sheet
    WHERE g.row_num <> h.header_row AND g.sheet = 'train'
),
data AS (
    SELECT nullif(cells[list_position(header, 'name')], '') AS name,
           nullif(cells[list_position(header, 'type_line')], '') AS type_line,
           nullif(cells[list_position(header, 'oracle_text')], '') AS oracle_text,
           nullif(cells[list_position(header, 'cmc')], '') AS cmc,
           nullif(cells[list_position(header, 'colors')], '') AS colors,
           nullif(cells[list_position(header, 'set')], '') AS "set",
           nullif(cells[list_position(header, 'collector_number')], '') AS collector_number,
           nullif(cells[list_position(header, 'rarity')], '') AS rarity,
           nullif(cells[list_position(header, 'image_uris')], '') AS image_uris
    FROM cells
),
typed AS (
    SELECT DISTINCT name, type_line, oracle_text, CAST(cmc AS DOUBLE) AS cmc, colors, "set",
           CAST(collector_number AS DOUBLE) AS collector_number, rarity, image_uris
    FROM data
    WHERE name IS NOT NULL AND type_line IS NOT NULL AND oracle_text IS NOT NULL AND cmc IS NOT NULL
      AND colors IS NOT NULL AND "set" IS NOT NULL AND collector_number IS NOT NULL
      AND rarity IS NOT NULL AND image_uris IS NOT NULL
)
SELECT name, type_line, oracle_text,
       CASE WHEN max(cmc) OVER () > min(cmc) OVER ()
            THEN (cmc - min(cmc) OVER ()) / (max(cmc) OVER () - min(cmc) OVER ()) ELSE 0.0 END AS cmc,
       colors, "set",
       CASE WHEN max(collector_number) OVER () > min(collector_number) OVER ()
            THEN (collector_number - min(collector_number) OVER ())
                 / (max(collector_number) OVER () - min(collector_number) OVER ()) ELSE 0.0 END AS collector_number,
       rarity, image_uris
FROM typed
