SELECT forecaster, city, time_bucket(INTERVAL 6 HOUR, ts) - to_hours(6 * step) AS period_start,
       count(*) AS n_samples, avg(residual) AS bias, sqrt(avg(residual ** 2)) AS rmse,
       count(*) FILTER (is_bad AND NOT alert) AS n_missed
FROM ({{forecast_pairs}}), range(4) steps(step)
GROUP BY ALL
