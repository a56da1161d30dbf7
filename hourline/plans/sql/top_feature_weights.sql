SELECT model_id,
       row_number() OVER (PARTITION BY model_id ORDER BY abs(weight) DESC, feature)::INTEGER AS place,
       feature, weight, weight > 0 AS raises_pm2_5
FROM model_terms
WHERE isfinite(weight)
QUALIFY place <= 25
