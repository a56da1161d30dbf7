SELECT city, cycle_name, slot::INTEGER AS slot, count(*) AS n_readings,
       avg(pm2_5) AS mean_pm2_5, median(pm2_5) AS median_pm2_5,
       avg((pm2_5 >= 35.4)::INTEGER) AS share_bad
FROM (
    SELECT city, pm2_5, unnest(['hour', 'dow', 'month']) AS cycle_name,
           unnest([hour(ts), isodow(ts) - 1, month(ts)]) AS slot
    FROM ({{current_readings}})
    WHERE pm2_5 IS NOT NULL
)
GROUP BY ALL
