WITH grid AS (
    SELECT * EXCLUDE (has_weather, has_air)
    FROM (SELECT DISTINCT city, site_id FROM ({{validate_responses}}) WHERE status = 'ok')
    JOIN ({{calendar_hours}}) USING (city)
    LEFT JOIN ({{merge_weather_air}}) USING (city, site_id, ts)
)
SELECT * FROM ({{interpolated_grid}})
