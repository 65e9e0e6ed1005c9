-- Change in accuracy from run to run of each model version, and its first alert.
WITH j AS (
    SELECT run_id, model_version, run_at, CASE WHEN NOT isnan(accuracy) THEN accuracy END AS accuracy,
           accuracy IS NULL OR isnan(accuracy) OR accuracy < 0.65 OR NOT coalesce(upper(trim(test_status)) = 'PASSED', false) AS alert
    FROM monitor_runs
),
o AS (
    SELECT *, row_number() OVER w AS run_number,
           last_value(accuracy IGNORE NULLS) OVER (PARTITION BY model_version ORDER BY run_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
           count(*) FILTER (WHERE alert) OVER (PARTITION BY model_version ORDER BY run_at, run_id ROWS UNBOUNDED PRECEDING) AS alerts
    FROM j WINDOW w AS (PARTITION BY model_version ORDER BY run_at, run_id)
)
SELECT run_id, model_version, run_at, CAST(run_number AS INTEGER) AS run_number, accuracy, accuracy - before AS accuracy_change,
       alert, alert AND alerts = 1 AS first_alert
FROM o
