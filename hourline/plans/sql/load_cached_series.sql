WITH latest AS (
    SELECT city, site_id, ts,
           [try_cast(field AS DOUBLE) FOR field IN arg_max(fields, line_no)[2:15]] AS numbers
    FROM ({{checked_cache_lines}})
    WHERE is_good
    GROUP BY city, site_id, ts
)
SELECT city, site_id, ts,
       numbers[1] AS temperature_2m, numbers[2] AS relative_humidity_2m,
       numbers[3] AS dew_point_2m, numbers[4] AS surface_pressure, numbers[5] AS wind_speed_10m,
       numbers[6] AS wind_direction_10m, numbers[7] AS precipitation, numbers[8] AS cloud_cover,
       numbers[9] AS boundary_layer_height, numbers[10] AS shortwave_radiation,
       numbers[11] AS pm2_5, numbers[12] AS pm10, numbers[13] AS nitrogen_dioxide,
       numbers[14] AS ozone
FROM latest
