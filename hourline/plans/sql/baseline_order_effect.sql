WITH baselines AS (
    SELECT forecaster, residual, pm2_5,
           lag(pm2_5, 1, pm2_5) OVER (PARTITION BY forecaster, city, site_id ORDER BY ts)
               AS per_series,
           lag(pm2_5, 1, pm2_5) OVER (PARTITION BY forecaster ORDER BY ts, city, site_id)
               AS interleaved
    FROM ({{forecast_pairs}})
)
SELECT forecaster, row_order, sqrt(avg((baseline - pm2_5) ** 2)) AS rmse_baseline,
       100 * (1 - sqrt(avg(residual ** 2)) / (rmse_baseline + 1e-8)) AS rmse_improvement
FROM baselines UNPIVOT (baseline FOR row_order IN (per_series, interleaved))
GROUP BY forecaster, row_order
