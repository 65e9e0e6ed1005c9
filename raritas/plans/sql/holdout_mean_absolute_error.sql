-- Mean absolute class-code error per model version.
SELECT model_version, CAST(count(*) AS BIGINT) AS rows, avg(abs(rarity_true - rarity_pred)) AS mae
FROM scored_cards WHERE rarity_true IS NOT NULL GROUP BY model_version
