-- Agreement of each two model versions on the cards both have scored.
WITH latest AS (
    SELECT meta_id, model_version, rarity_true = rarity_pred AS correct
    FROM (SELECT DISTINCT ON (meta_id, model_version) * FROM scored_cards ORDER BY meta_id, model_version, scored_at DESC)
    WHERE rarity_true IS NOT NULL
)
SELECT a.model_version AS version_a, b.model_version AS version_b, count(*) AS cards,
       count(*) FILTER (WHERE a.correct AND b.correct) AS both_right, count(*) FILTER (WHERE a.correct AND NOT b.correct) AS only_a_right,
       count(*) FILTER (WHERE NOT a.correct AND b.correct) AS only_b_right, count(*) FILTER (WHERE NOT a.correct AND NOT b.correct) AS both_wrong,
       avg(CAST(a.correct AS INTEGER)) AS accuracy_a, avg(CAST(b.correct AS INTEGER)) AS accuracy_b
FROM latest a JOIN latest b ON a.meta_id = b.meta_id AND a.model_version < b.model_version
GROUP BY ALL
