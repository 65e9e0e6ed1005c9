-- Deliveries, versions, first landing, last update and redelivery per printing.
WITH v AS (
    SELECT print_id, updated_at, count(*) AS n, min(landed_at) AS first_landed
    FROM card_printings GROUP BY print_id, updated_at
)
SELECT print_id, CAST(sum(n) AS BIGINT) AS deliveries, CAST(count(*) AS BIGINT) AS versions,
       min(first_landed) AS first_landed_at, max(updated_at) AS last_updated_at,
       bool_or(n > 1) AS redelivered
FROM v GROUP BY print_id
