SELECT forecaster, city,
       sqrt(avg(residual ** 2)) AS rmse,
       1 - sum(residual ** 2) / (var_pop(pm2_5) * count(*) + 1e-8) AS r2,
       avg(abs(residual)) AS mae,
       2 * count_if(is_bad AND alert) / greatest(count_if(is_bad) + count_if(alert), 1) AS f1_bad,
       count_if(is_bad AND alert) / (count_if(is_bad) + 1e-8) AS recall_bad,
       count(*) AS n_samples,
       100 * count_if(is_bad) / count(*) AS pct_bad
FROM ({{forecast_pairs}})
GROUP BY ALL
