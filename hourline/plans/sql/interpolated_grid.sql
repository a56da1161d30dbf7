-- The rows of the caller's `grid`, with each variable filled on a straight line in time.
WITH cells AS (
    SELECT *, if(value IS NULL, NULL, epoch(ts)) AS known_at
    FROM grid UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (city, site_id, ts))))
), bracketed AS (
    SELECT *,
           arg_max(value, known_at) OVER so_far AS y0, max(known_at) OVER so_far AS t0,
           arg_min(value, known_at) OVER to_come AS y1, min(known_at) OVER to_come AS t1
    FROM cells
    WINDOW so_far AS (PARTITION BY city, site_id, variable ORDER BY ts),
           to_come AS (PARTITION BY city, site_id, variable ORDER BY ts DESC)
), filled AS (
    SELECT city, site_id, ts, variable,
           coalesce(value, y0 + (y1 - y0) * (epoch(ts) - t0) / (t1 - t0), y0, y1) AS value
    FROM bracketed
)
SELECT *
FROM filled PIVOT (max(value) FOR variable IN (
    'temperature_2m', 'relative_humidity_2m', 'dew_point_2m', 'surface_pressure', 'wind_speed_10m',
    'wind_direction_10m', 'precipitation', 'cloud_cover', 'boundary_layer_height',
    'shortwave_radiation', 'pm2_5', 'pm10', 'nitrogen_dioxide', 'ozone'))
