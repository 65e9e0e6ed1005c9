-- Latest printings in English that are not art-series layouts.
WITH latest AS (
    SELECT * FROM card_printings
    QUALIFY row_number() OVER (PARTITION BY print_id ORDER BY updated_at DESC, landed_at DESC) = 1
),
eligible AS (
    SELECT * FROM latest WHERE lang = 'en' AND (layout IS NULL OR layout <> 'art_series')
)
SELECT print_id, name, "set", collector_number, layout FROM eligible
