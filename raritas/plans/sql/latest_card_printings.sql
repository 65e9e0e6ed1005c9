-- Latest version of every printing: greatest updated_at, then landed_at.
WITH latest AS (
    SELECT * FROM card_printings
    QUALIFY row_number() OVER (PARTITION BY print_id ORDER BY updated_at DESC, landed_at DESC) = 1
)
SELECT * FROM latest
