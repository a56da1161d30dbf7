-- The standing forecasts that have a finite actual value.
SELECT *, predicted - pm2_5 AS residual, pm2_5 >= 35.4 AS is_bad, predicted >= 35.4 AS alert
FROM ({{standing_forecasts}})
WHERE isfinite(pm2_5)
