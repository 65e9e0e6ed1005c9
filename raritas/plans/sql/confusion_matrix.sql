-- Rows per (model version, true class, predicted class).
SELECT model_version, rarity_true, rarity_pred, CAST(count(*) AS BIGINT) AS rows
FROM scored_cards WHERE rarity_true IS NOT NULL GROUP BY model_version, rarity_true, rarity_pred
