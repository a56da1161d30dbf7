WITH anchors AS (
    SELECT city, site_id, ts, pm2_5, lead(pm2_5, 1, pm2_5) OVER along AS next_value,
           coalesce(date_diff('hour', ts, lead(ts) OVER along), 1) AS apart
    FROM ({{current_readings}})
    WHERE pm2_5 IS NOT NULL
    WINDOW along AS (PARTITION BY city, site_id ORDER BY ts)
)
SELECT city, site_id, ts + to_hours(step) AS ts,
       pm2_5 + (next_value - pm2_5) * step / apart AS pm2_5, if(step = 0, 0, apart - 1) AS gap_hours
FROM (SELECT *, unnest(range(apart)) AS step FROM anchors)
