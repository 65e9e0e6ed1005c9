-- Holdout accuracy per model version; rows with a null true label left out.
SELECT model_version, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE rarity_pred = rarity_true) AS BIGINT) AS correct,
       count(*) FILTER (WHERE rarity_pred = rarity_true) / count(*) AS accuracy
FROM scored_cards WHERE rarity_true IS NOT NULL GROUP BY model_version
