SELECT city, lag_hours AS horizon_hours, count(*) AS n_samples,
       sqrt(avg((earlier - later) ** 2)) AS rmse, avg(abs(earlier - later)) AS mae,
       count(*) FILTER (later >= 35.4) AS n_bad,
       count(*) FILTER (later >= 35.4 AND earlier >= 35.4) / (n_bad + 1e-8) AS recall_bad
FROM ({{lagged_pairs}})
WHERE lag_hours IN (1, 2, 3, 6, 12, 24, 48, 72, 168)
GROUP BY city, lag_hours
