SELECT * EXCLUDE (weather_response_id, air_response_id),
       weather_response_id IS NOT NULL AS has_weather, air_response_id IS NOT NULL AS has_air
FROM ({{latest_feed_rows}})
