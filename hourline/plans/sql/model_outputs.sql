-- Each of the caller's `models` applied to each row of its `features` that has every term.
-- `scaled_terms` are the row's scaled term values, and `output` the scaled prediction.
WITH cells AS (
    SELECT *
    FROM (SELECT * EXCLUDE (pm2_5, pm10, nitrogen_dioxide, ozone) FROM features)
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (city, site_id, ts))))
), terms AS (
    SELECT city, site_id, ts, pm2_5, models.*, feature, weight,
           if(starts_with(feature, 'city_'), (feature = 'city_' || city)::DOUBLE, value) AS x,
           if(isfinite(weight) AND isfinite(feature_mean) AND isfinite(feature_std),
              (x - feature_mean) / greatest(feature_std, 1e-8), NULL) AS z
    FROM (SELECT city, site_id, ts, pm2_5 FROM features)
    CROSS JOIN models
    LEFT JOIN model_terms USING (model_id)
    LEFT JOIN cells USING (city, site_id, ts, feature)
)
SELECT city, site_id, ts, pm2_5, model_id, alpha, target_mean, target_std,
       max(intercept) + coalesce(sum(weight * z), 0) AS output,
       list({'feature': feature, 'weight': weight, 'x': x, 'z': z})
           FILTER (z IS NOT NULL) AS scaled_terms
FROM terms
GROUP BY ALL
HAVING count(z) = count(feature)
