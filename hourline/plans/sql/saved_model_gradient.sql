WITH features AS ({{build_features}}), models AS ({{newest_model}}),
residuals AS (
    SELECT alpha, output - (pm2_5 - target_mean) / greatest(target_std, 1e-8) AS r,
           unnest(list_append(scaled_terms, {'feature': 'intercept', 'weight': 0, 'z': 1}),
                  recursive := true)
    FROM ({{model_outputs}})
    WHERE pm2_5 IS NOT NULL
)
SELECT feature, 2 * avg(r * z) + 2 * alpha * weight AS gradient, count(*) AS n_rows,
       avg(r * r) AS mse, mse + alpha * sum(weight * weight) OVER () AS ridge_loss
FROM residuals
GROUP BY feature, weight, alpha
