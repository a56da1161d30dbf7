SELECT forecaster, city, date_trunc('month', ts)::DATE AS month_start,
       hour(ts)::INTEGER AS hour_of_day, count(*) AS n_samples,
       avg(residual) AS bias, avg(abs(residual)) AS mae, sqrt(avg(residual ** 2)) AS rmse,
       count(*) FILTER (is_bad AND NOT alert) AS n_missed
FROM ({{forecast_pairs}})
GROUP BY forecaster, CUBE (city, month_start, hour_of_day)
