-- Each forecaster's last issue for a series and hour, if it predicts a finite value.
SELECT forecaster, city, site_id, ts, pm2_5, predicted
FROM forecasts
QUALIFY row_number() OVER (PARTITION BY forecaster, city, site_id, ts ORDER BY forecast_id DESC) = 1
    AND isfinite(predicted)
