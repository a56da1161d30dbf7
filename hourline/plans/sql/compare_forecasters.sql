WITH pairs AS ({{forecast_pairs}})
SELECT a.forecaster AS forecaster_a, b.forecaster AS forecaster_b, city, count(*) AS n_shared,
       sqrt(avg(a.residual ** 2)) AS rmse_a, sqrt(avg(b.residual ** 2)) AS rmse_b,
       100 * (1 - rmse_a / (rmse_b + 1e-8)) AS improvement,
       count(*) FILTER (abs(b.residual) - abs(a.residual) > 1e-9) AS wins_a,
       count(*) FILTER (abs(a.residual) - abs(b.residual) > 1e-9) AS wins_b,
       n_shared - wins_a - wins_b AS n_ties
FROM pairs a JOIN pairs b USING (city, site_id, ts)
WHERE a.forecaster < b.forecaster
GROUP BY forecaster_a, forecaster_b, city
