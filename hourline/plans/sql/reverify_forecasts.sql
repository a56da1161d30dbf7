WITH matched AS (
    SELECT forecaster, city, predicted, readings.pm2_5 AS measured,
           if(isfinite(standing.pm2_5), standing.pm2_5, NULL) AS logged
    FROM ({{standing_forecasts}}) standing
    LEFT JOIN ({{current_readings}}) readings USING (city, site_id, ts)
)
SELECT forecaster, city, count(*) AS n_forecasts, count(measured) AS n_verified,
       sqrt(avg((predicted - measured) ** 2)) AS rmse_current,
       sqrt(avg((predicted - logged) ** 2)) AS rmse_logged,
       count(*) FILTER (measured <> logged) AS n_corrected,
       count(*) FILTER ((measured >= 35.4) <> (logged >= 35.4)) AS n_class_flips
FROM matched
GROUP BY ALL
