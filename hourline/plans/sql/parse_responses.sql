WITH usable AS MATERIALIZED (
    SELECT api_responses.*,
           if(api_responses.feed = 'weather', body, NULL) AS weather,
           if(api_responses.feed = 'air', body, NULL) AS air
    FROM api_responses JOIN ({{validate_responses}}) USING (response_id)
    WHERE status = 'ok'
)
SELECT response_id,
       strptime(unnest(body ->> '$.hourly.time[*]'), '%Y-%m-%dT%H:%M') AS ts,
       city, site_id, feed,
       unnest(weather ->> '$.hourly.temperature_2m[*]')::DOUBLE AS temperature_2m,
       unnest(weather ->> '$.hourly.relative_humidity_2m[*]')::DOUBLE AS relative_humidity_2m,
       unnest(weather ->> '$.hourly.dew_point_2m[*]')::DOUBLE AS dew_point_2m,
       unnest(weather ->> '$.hourly.surface_pressure[*]')::DOUBLE AS surface_pressure,
       unnest(weather ->> '$.hourly.wind_speed_10m[*]')::DOUBLE AS wind_speed_10m,
       unnest(weather ->> '$.hourly.wind_direction_10m[*]')::DOUBLE AS wind_direction_10m,
       unnest(weather ->> '$.hourly.precipitation[*]')::DOUBLE AS precipitation,
       unnest(weather ->> '$.hourly.cloud_cover[*]')::DOUBLE AS cloud_cover,
       unnest(weather ->> '$.hourly.boundary_layer_height[*]')::DOUBLE AS boundary_layer_height,
       unnest(weather ->> '$.hourly.shortwave_radiation[*]')::DOUBLE AS shortwave_radiation,
       unnest(air ->> '$.hourly.pm2_5[*]')::DOUBLE AS pm2_5,
       unnest(air ->> '$.hourly.pm10[*]')::DOUBLE AS pm10,
       unnest(air ->> '$.hourly.nitrogen_dioxide[*]')::DOUBLE AS nitrogen_dioxide,
       unnest(air ->> '$.hourly.ozone[*]')::DOUBLE AS ozone
FROM usable
