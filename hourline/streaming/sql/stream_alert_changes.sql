WITH changes AS (
    SELECT *
    FROM ({{standing_forecasts}})
    QUALIFY (predicted >= 35.4) <> lag(predicted >= 35.4, 1, false)
                                   OVER (PARTITION BY forecaster, city, site_id ORDER BY ts)
)
SELECT forecaster, city, site_id, ts, if(predicted >= 35.4, 'raised', 'cleared') AS transition,
       predicted, lag(ts) OVER (PARTITION BY forecaster, city, site_id ORDER BY ts) AS previous_ts
FROM changes
