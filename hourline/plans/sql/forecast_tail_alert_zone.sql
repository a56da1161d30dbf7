SELECT forecaster, city, site_id, ts, pm2_5, predicted, is_bad OR alert AS in_zone,
       if(in_zone, 35.4::DOUBLE, NULL) AS zone_low,
       if(in_zone, greatest(pm2_5, predicted), NULL) AS zone_high
FROM ({{forecast_pairs}})
QUALIFY ts > max(ts) OVER (PARTITION BY forecaster, city, site_id) - INTERVAL 720 HOUR
