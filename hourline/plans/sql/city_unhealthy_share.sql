WITH hours AS (
    SELECT *, if(count(*) OVER day_before = 24, avg(pm2_5) OVER day_before, NULL) AS day_mean
    FROM ({{complete_series}})
    WHERE pm2_5 IS NOT NULL
    WINDOW day_before AS (
        PARTITION BY city, site_id ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT city, count(DISTINCT site_id) AS n_sites, count(*) AS n_hours, avg(pm2_5) AS mean_pm2_5,
       avg((round(pm2_5, 6) >= 35.4)::INTEGER) AS share_bad, max(day_mean) AS worst_24h_mean
FROM hours
GROUP BY city
