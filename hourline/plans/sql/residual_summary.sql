SELECT forecaster, count(*) AS n_samples, avg(residual) AS mean_residual,
       sqrt(avg(centred ** 2)) AS std_residual,
       min(residual) AS min_residual, max(residual) AS max_residual,
       if(min_residual < max_residual, avg(centred ** 3) / std_residual ** 3, NULL) AS skewness,
       if(min_residual < max_residual, avg(centred ** 4) / std_residual ** 4 - 3, NULL)
           AS excess_kurtosis,
       min(least(pm2_5, predicted)) AS axis_low, max(greatest(pm2_5, predicted)) AS axis_high
FROM (
    SELECT *, residual - avg(residual) OVER (PARTITION BY forecaster) AS centred
    FROM ({{forecast_pairs}})
)
GROUP BY forecaster
