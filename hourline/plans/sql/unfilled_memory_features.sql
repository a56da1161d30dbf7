WITH hourly AS ({{current_readings}})
SELECT city, site_id, ts, pm2_5, COLUMNS('^(pressure|pm25)_')
FROM ({{hourly_features}})
