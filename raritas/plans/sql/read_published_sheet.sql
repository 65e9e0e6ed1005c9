-- Data rows of each sheet: cells mapped by the header row, blanks null.
WITH hdr AS (
    SELECT sheet, arg_min(cells, row_num) AS header, min(row_num) AS header_row FROM sheet_rows GROUP BY sheet
),
cells AS (
    SELECT g.sheet, g.row_num, g.cells, h.header FROM sheet_rows g JOIN hdr h ON h.sheet = g.sheet
    WHERE g.row_num <> h.header_row
),
data AS (
    SELECT sheet, row_num,
           nullif(cells[list_position(header, 'name')], '') AS name,
           nullif(cells[list_position(header, 'type_line')], '') AS type_line,
           nullif(cells[list_position(header, 'oracle_text')], '') AS oracle_text,
           nullif(cells[list_position(header, 'cmc')], '') AS cmc,
           nullif(cells[list_position(header, 'colors')], '') AS colors,
           nullif(cells[list_position(header, 'set')], '') AS "set",
           nullif(cells[list_position(header, 'collector_number')], '') AS collector_number,
           nullif(cells[list_position(header, 'rarity')], '') AS rarity,
           nullif(cells[list_position(header, 'image_uris')], '') AS image_uris
    FROM cells
)
SELECT * FROM data
