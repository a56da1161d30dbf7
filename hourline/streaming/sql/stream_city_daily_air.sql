WITH in_time AS (
    SELECT *
    FROM observations
    WHERE ts = date_trunc('hour', ts) AND fetched_at <= ts + INTERVAL 48 HOUR
    QUALIFY row_number() OVER (PARTITION BY city, site_id, ts ORDER BY reading_id DESC) = 1
)
SELECT city, ts::DATE AS obs_date, count(*) AS n_readings, count(*) FILTER (pm2_5 >= 35.4) AS n_bad,
       avg(pm2_5) AS mean_pm2_5, max(pm2_5) AS max_pm2_5, round(avg(pm2_5), 6) >= 35.4 AS exceeded
FROM in_time
WHERE isfinite(pm2_5)
GROUP BY ALL
