SELECT DISTINCT forecast_id, reading_id, forecaster, city, site_id, ts, predicted,
       observations.pm2_5, predicted - observations.pm2_5 AS residual,
       if(observations.pm2_5 >= 35.4, if(predicted >= 35.4, 'hit', 'miss'),
          if(predicted >= 35.4, 'false_alert', 'clear')) AS outcome
FROM forecasts JOIN observations USING (city, site_id, ts)
WHERE isfinite(predicted) AND isfinite(observations.pm2_5)
  AND fetched_at BETWEEN issued_at AND issued_at + INTERVAL 48 HOUR
