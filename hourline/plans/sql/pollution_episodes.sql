WITH bad_hours AS (
    SELECT city, ts, avg(pm2_5) AS level, count(*) FILTER (pm2_5 >= 35.4) AS bad_sites,
           epoch(ts) / 3600 - row_number() OVER (PARTITION BY city ORDER BY ts) AS episode
    FROM ({{current_readings}})
    GROUP BY city, ts
    HAVING round(level, 6) >= 35.4
)
SELECT city, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_hours,
       avg(level) AS mean_level, max(level) AS peak_level, max(bad_sites) AS max_bad_sites
FROM bad_hours
GROUP BY city, episode
