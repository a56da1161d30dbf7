WITH grid AS ({{readings_on_calendar}})
SELECT filled.*, reading_id IS NOT NULL AS observed
FROM ({{interpolated_grid}}) filled
LEFT JOIN ({{current_readings}}) USING (city, site_id, ts)
