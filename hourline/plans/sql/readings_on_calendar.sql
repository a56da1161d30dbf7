-- Every calendar hour of every series, with its current reading where there is one.
WITH readings AS ({{current_readings}})
SELECT * EXCLUDE (reading_id, fetched_at)
FROM (SELECT DISTINCT city, site_id FROM readings)
JOIN ({{calendar_hours}}) USING (city)
LEFT JOIN readings USING (city, site_id, ts)
