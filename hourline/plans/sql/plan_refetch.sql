WITH missing AS (
    SELECT city, site_id, feed, ts::DATE AS day, count(*) AS hours
    FROM ({{calendar_hours}})
    LEFT JOIN (SELECT DISTINCT city, site_id FROM api_responses) USING (city)
    LEFT JOIN ({{merge_weather_air}}) USING (city, site_id, ts)
    CROSS JOIN (VALUES ('weather'), ('air')) AS feeds(feed)
    WHERE if(feed = 'air', coalesce(pm2_5, pm10, nitrogen_dioxide, ozone),
             coalesce(temperature_2m, relative_humidity_2m, dew_point_2m, surface_pressure,
                      wind_speed_10m, wind_direction_10m, precipitation, cloud_cover,
                      boundary_layer_height, shortwave_radiation)) IS NULL
    GROUP BY ALL
), runs AS (
    SELECT *, day - (row_number() OVER (PARTITION BY city, site_id, feed ORDER BY day))::INT AS run
    FROM missing
)
SELECT city, site_id, feed, min(day) AS from_date, max(day) AS to_date,
       sum(hours)::BIGINT AS missing_hours, lat, lon, tz
FROM runs JOIN cities USING (city)
GROUP BY city, site_id, feed, run, lat, lon, tz
