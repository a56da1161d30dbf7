SELECT forecaster,
       (row_number() OVER (PARTITION BY forecaster ORDER BY ts, city, site_id))::INT AS place,
       city, site_id, ts, pm2_5, predicted, is_bad OR alert AS in_zone,
       if(in_zone, 35.4::DOUBLE, NULL) AS zone_low,
       if(in_zone, greatest(pm2_5, predicted), NULL) AS zone_high
FROM (
    FROM ({{forecast_pairs}})
    QUALIFY row_number() OVER (PARTITION BY forecaster
                               ORDER BY ts DESC, city DESC, site_id DESC) <= 720
)
