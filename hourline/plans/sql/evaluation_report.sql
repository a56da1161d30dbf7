WITH pairs AS (
    SELECT *,
           lag(pm2_5, 1, pm2_5) OVER (PARTITION BY forecaster, city, site_id ORDER BY ts) AS baseline
    FROM ({{forecast_pairs}})
)
SELECT forecaster, count(*) AS n_samples,
       sqrt(avg(residual ** 2)) AS rmse_model,
       sqrt(avg((baseline - pm2_5) ** 2)) AS rmse_baseline,
       100 * (1 - rmse_model / (rmse_baseline + 1e-8)) AS rmse_improvement,
       1 - sum(residual ** 2) / (var_pop(pm2_5) * count(*) + 1e-8) AS r2,
       avg(abs(residual)) AS mae,
       2 * count_if(is_bad AND alert) / greatest(count_if(is_bad) + count_if(alert), 1) AS f1_bad,
       count_if(is_bad AND alert) / (count_if(is_bad) + 1e-8) AS recall_bad
FROM pairs
GROUP BY forecaster
