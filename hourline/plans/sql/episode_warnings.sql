WITH linked AS (
    SELECT *, lag(is_bad) OVER along AND lag(ts) OVER along = ts - INTERVAL 1 HOUR AS continues
    FROM ({{forecast_pairs}})
    WINDOW along AS (PARTITION BY forecaster, city, site_id ORDER BY ts)
), bad_hours AS (
    SELECT *, max(if(continues, NULL, ts)) OVER (PARTITION BY forecaster, city, site_id ORDER BY ts)
                  AS start_ts
    FROM linked
    WHERE is_bad
)
SELECT forecaster, city, site_id, start_ts, max(ts) AS end_ts, count(*) AS n_hours,
       max(pm2_5) AS peak_pm2_5, count(*) FILTER (alert) AS warned_hours,
       date_diff('hour', start_ts, min(ts) FILTER (alert)) AS delay_hours
FROM bad_hours
GROUP BY forecaster, city, site_id, start_ts
