-- Alert and reason per monitoring run: low or missing accuracy, failed self-test.
WITH j AS (
    SELECT run_id,
           accuracy IS NULL OR isnan(accuracy) OR accuracy < 0.65 AS low,
           NOT coalesce(upper(trim(test_status)) = 'PASSED', false) AS failed
    FROM monitor_runs
)
SELECT run_id, low OR failed AS alert,
       CASE WHEN low AND failed THEN 'both' WHEN low THEN 'low_accuracy'
            WHEN failed THEN 'tests_failed' END AS reason
FROM j
