-- cmc truncated toward zero; NaN, infinities and out-of-range values give null.
SELECT meta_id,
       CASE WHEN isnan(cmc) OR isinf(cmc) OR trunc(cmc) > 2147483647 OR trunc(cmc) < -2147483648
            THEN NULL ELSE CAST(trunc(cmc) AS INTEGER) END AS cmc_int
FROM card_metadata
