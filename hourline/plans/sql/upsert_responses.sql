WITH stored AS (
    SELECT *
    FROM (SELECT * EXCLUDE (reading_id, fetched_at) FROM ({{current_readings}}))
    UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (city, site_id, ts))))
), incoming AS (
    SELECT *
    FROM ({{merge_weather_air}})
    UNPIVOT INCLUDE NULLS (
        value FOR variable IN (COLUMNS(* EXCLUDE (city, site_id, ts, has_weather, has_air))))
    WHERE ts = date_trunc('hour', ts)
      AND if(variable IN ('pm2_5', 'pm10', 'nitrogen_dioxide', 'ozone'), has_air, has_weather)
), merged AS (
    SELECT city, site_id, ts, variable,
           if(incoming.ts IS NULL, stored.value, incoming.value) AS result,
           CASE WHEN stored.ts IS NULL THEN 'inserted'
                WHEN bool_or(result IS DISTINCT FROM stored.value)
                     OVER (PARTITION BY city, site_id, ts) THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM stored FULL JOIN incoming USING (city, site_id, ts, variable)
)
SELECT * EXCLUDE (action), action
FROM merged PIVOT (max(result) FOR variable IN (
    'temperature_2m', 'relative_humidity_2m', 'dew_point_2m', 'surface_pressure', 'wind_speed_10m',
    'wind_direction_10m', 'precipitation', 'cloud_cover', 'boundary_layer_height',
    'shortwave_radiation', 'pm2_5', 'pm10', 'nitrogen_dioxide', 'ozone'))
