-- Per-class precision, recall, F1 and support, then accuracy, macro and weighted rows.
WITH s AS (SELECT * FROM scored_cards WHERE rarity_true IS NOT NULL),
classes AS (
    SELECT DISTINCT model_version, rarity_true AS c FROM s
    UNION SELECT DISTINCT model_version, rarity_pred FROM s
),
stats AS (
    SELECT k.model_version, k.c,
           (SELECT count(*) FROM s WHERE s.model_version = k.model_version AND s.rarity_true = k.c) AS support,
           (SELECT count(*) FROM s WHERE s.model_version = k.model_version AND s.rarity_pred = k.c) AS predicted,
           (SELECT count(*) FROM s WHERE s.model_version = k.model_version AND s.rarity_true = k.c
                                     AND s.rarity_pred = k.c) AS tp
    FROM classes k
),
pc AS (
    SELECT model_version, c, support, tp,
           CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS p,
           CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS r
    FROM stats
),
pcf AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END AS f FROM pc),
tot AS (
    SELECT model_version, sum(support) AS total, sum(tp) AS tp_total, avg(p) AS mp, avg(r) AS mr,
           avg(f) AS mf, sum(p * support) AS wp, sum(r * support) AS wr, sum(f * support) AS wf
    FROM pcf GROUP BY model_version
)
SELECT model_version, CAST(c AS VARCHAR) AS label, p AS precision, r AS recall, f AS f1,
       CAST(support AS BIGINT) AS support FROM pcf
UNION ALL
SELECT model_version, 'accuracy', tp_total / total, tp_total / total, tp_total / total, CAST(total AS BIGINT) FROM tot
UNION ALL
SELECT model_version, 'macro avg', mp, mr, mf, CAST(total AS BIGINT) FROM tot
UNION ALL
SELECT model_version, 'weighted avg', wp / total, wr / total, wf / total, CAST(total AS BIGINT) FROM tot
