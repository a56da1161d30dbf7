WITH complete AS ({{complete_feature_rows}}),
features AS (SELECT * FROM ({{build_features}}) SEMI JOIN complete USING (city, site_id, ts)),
feature_names AS (
    SELECT name
    FROM (SELECT count(COLUMNS(* EXCLUDE (city, site_id, ts, pm2_5))) FROM complete)
    UNPIVOT (n FOR name IN (COLUMNS(*)))
), judged AS (
    SELECT model_id, count(feature) AS n_terms,
           bool_and(isfinite(intercept) AND isfinite(target_mean) AND isfinite(target_std)
                    AND (feature IS NULL
                         OR isfinite(weight) AND isfinite(feature_mean) AND isfinite(feature_std)
                            AND (starts_with(feature, 'city_')
                                 OR feature IN (SELECT name FROM feature_names)))) AS usable
    FROM saved_models LEFT JOIN model_terms USING (model_id)
    GROUP BY model_id
), models AS (
    SELECT saved_models.* FROM saved_models JOIN judged USING (model_id) WHERE usable
), errors AS (
    SELECT model_id, output * target_std + target_mean - pm2_5 AS error FROM ({{model_outputs}})
)
SELECT model_id, n_terms, usable, (SELECT count(*) FROM features) AS n_rows,
       sqrt(avg(error * error)) AS rmse, avg(error) AS bias
FROM judged LEFT JOIN errors USING (model_id)
GROUP BY model_id, n_terms, usable
