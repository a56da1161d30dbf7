WITH features AS ({{build_features}}), models AS ({{newest_model}}), terms AS (
    SELECT city, site_id, ts, model_id, target_std, output * target_std + target_mean AS predicted,
           unnest(scaled_terms, recursive := true)
    FROM ({{model_outputs}})
    WHERE predicted >= 35.4
), ranked AS (
    SELECT *, weight * z * target_std AS contribution,
           (row_number() OVER (PARTITION BY city, site_id, ts
                               ORDER BY round(weight * z * target_std, 6) DESC, feature)
           )::INT AS place
    FROM terms
)
SELECT city, site_id, ts, place, feature, x AS feature_value, contribution, predicted,
       intercept * models.target_std + target_mean AS base_level,
       sum(if(place > 3, contribution, 0)) OVER (PARTITION BY city, site_id, ts) AS other_terms
FROM ranked JOIN models USING (model_id)
QUALIFY place <= 3
