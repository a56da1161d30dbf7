-- Every two PM2.5 values of one series that lie at most a week apart.
WITH measured AS (
    SELECT city, site_id, ts, pm2_5 FROM ({{current_readings}}) WHERE pm2_5 IS NOT NULL
)
SELECT later.city, lag_hours::INTEGER AS lag_hours, earlier.pm2_5 AS earlier, later.pm2_5 AS later
FROM (SELECT *, unnest(generate_series(1, 168)) AS lag_hours FROM measured) later
JOIN measured earlier
  ON earlier.city = later.city AND earlier.site_id = later.site_id
 AND earlier.ts = later.ts - to_hours(lag_hours)
