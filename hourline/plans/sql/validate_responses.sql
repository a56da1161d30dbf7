WITH parsed AS (
    SELECT *,
           if(json_valid(body), body, NULL)::JSON AS payload,
           json_extract_string(payload, '$.hourly.time[*]') AS times,
           if(feed = 'air', ['pm2_5', 'pm10', 'nitrogen_dioxide', 'ozone'],
              ['temperature_2m', 'relative_humidity_2m', 'dew_point_2m', 'surface_pressure',
               'wind_speed_10m', 'wind_direction_10m', 'precipitation', 'cloud_cover',
               'boundary_layer_height', 'shortwave_radiation']) AS owned
    FROM api_responses
), arrays AS (
    SELECT *,
           [entry FOR entry IN times
                  IF strftime(try_strptime(entry, '%Y-%m-%dT%H:%M'), '%Y-%m-%dT%H:%M') = entry]
               AS real_times,
           [json_extract(payload, '$.hourly.' || name) FOR name IN owned] AS members
    FROM parsed
)
SELECT response_id, city, site_id, feed,
       CASE WHEN http_status IS DISTINCT FROM 200 OR feed NOT IN ('weather', 'air') THEN 'failed'
            WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_type(payload, '$.hourly.time') IS DISTINCT FROM 'ARRAY' THEN 'no_time'
            WHEN list_unique(real_times) < len(times) THEN 'bad_time'
            WHEN list_bool_or([
                json_type(member) <> 'ARRAY'
                OR json_array_length(member) <> len(times)
                OR list_bool_or([json_type(entry) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                                 OR isfinite(try_cast(entry AS DOUBLE)) IS NOT TRUE
                                 FOR entry IN json_extract(member, '$[*]')
                                 IF json_type(entry) <> 'NULL'])
                FOR member IN members IF json_type(member) <> 'NULL']) THEN 'bad_values'
            ELSE 'ok' END AS status,
       if(status = 'ok', len(times), 0) AS n_hours
FROM arrays
