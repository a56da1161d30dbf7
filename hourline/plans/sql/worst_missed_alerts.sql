SELECT forecaster, city,
       row_number() OVER (PARTITION BY forecaster, city
                          ORDER BY pm2_5 DESC, predicted, ts, site_id)::INTEGER AS place,
       site_id, ts, pm2_5, predicted, pm2_5 - predicted AS shortfall
FROM ({{forecast_pairs}})
WHERE is_bad AND NOT alert
QUALIFY place <= 10
