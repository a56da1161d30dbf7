SELECT split, city, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
       avg(pm2_5) AS mean_pm2_5, avg((round(pm2_5, 6) >= 35.4)::INTEGER) AS share_bad
FROM ({{split_rows}})
GROUP BY ALL
