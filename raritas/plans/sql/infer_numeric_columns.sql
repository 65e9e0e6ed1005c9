-- Per column of the train sheet: non-null values, all numeric, all integral.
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
),
longf AS (
    SELECT column_name, v FROM (SELECT name, type_line, oracle_text, cmc, colors, "set", collector_number,
                                       rarity, image_uris FROM data WHERE sheet = 'train')
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
),
typed AS (
    SELECT column_name, v,
           regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND NOT isinf(TRY_CAST(v AS DOUBLE)) AS is_num,
           TRY_CAST(v AS DOUBLE) AS d
    FROM longf
)
SELECT column_name, CAST(count(v) AS BIGINT) AS non_null,
       count(v) > 0 AND coalesce(bool_and(is_num) FILTER (WHERE v IS NOT NULL), false) AS numeric,
       count(v) > 0 AND coalesce(bool_and(is_num AND d = floor(d)) FILTER (WHERE v IS NOT NULL), false) AS integral
FROM typed GROUP BY column_name
