-- The features of the caller's `hourly`, which has one row per series and hour.
WITH remembered AS (
    SELECT *,
           max(surface_pressure) OVER (along RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS p1,
           max(surface_pressure) OVER (along RANGE BETWEEN 2 PRECEDING AND 2 PRECEDING) AS p2,
           max(pm2_5) OVER (along RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS pm25_lag_1,
           max(pm2_5) OVER (along RANGE BETWEEN 2 PRECEDING AND 2 PRECEDING) AS pm25_lag_2,
           max(pm2_5) OVER (along RANGE BETWEEN 3 PRECEDING AND 3 PRECEDING) AS pm25_lag_3,
           max(pm2_5) OVER (along RANGE BETWEEN 6 PRECEDING AND 6 PRECEDING) AS pm25_lag_6,
           max(pm2_5) OVER (along RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING) AS pm25_lag_12,
           max(pm2_5) OVER (along RANGE BETWEEN 24 PRECEDING AND 24 PRECEDING) AS pm25_lag_24,
           max(pm2_5) OVER (along RANGE BETWEEN 48 PRECEDING AND 48 PRECEDING) AS pm25_lag_48,
           max(pm2_5) OVER (along RANGE BETWEEN 72 PRECEDING AND 72 PRECEDING) AS pm25_lag_72,
           max(pm2_5) OVER (along RANGE BETWEEN 168 PRECEDING AND 168 PRECEDING) AS pm25_lag_168,
           avg(pm2_5) OVER last_3 AS pm25_roll_mean_3h,
           coalesce(stddev_samp(pm2_5) OVER last_3, 0) AS pm25_roll_std_3h,
           avg(pm2_5) OVER last_6 AS pm25_roll_mean_6h,
           coalesce(stddev_samp(pm2_5) OVER last_6, 0) AS pm25_roll_std_6h,
           avg(pm2_5) OVER last_12 AS pm25_roll_mean_12h,
           coalesce(stddev_samp(pm2_5) OVER last_12, 0) AS pm25_roll_std_12h,
           avg(pm2_5) OVER last_24 AS pm25_roll_mean_24h,
           coalesce(stddev_samp(pm2_5) OVER last_24, 0) AS pm25_roll_std_24h
    FROM hourly
    WINDOW along AS (PARTITION BY city, site_id ORDER BY epoch(ts)::BIGINT // 3600),
           last_3 AS (along RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING),
           last_6 AS (along RANGE BETWEEN 6 PRECEDING AND 1 PRECEDING),
           last_12 AS (along RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING),
           last_24 AS (along RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)
)
SELECT city, site_id, ts, pm2_5, pm10, nitrogen_dioxide, ozone,
       temperature_2m, relative_humidity_2m, dew_point_2m, surface_pressure, wind_speed_10m,
       precipitation, cloud_cover, boundary_layer_height, shortwave_radiation,
       sin(2 * pi() * hour(ts) / 24) AS sin_hour,
       cos(2 * pi() * hour(ts) / 24) AS cos_hour,
       sin(2 * pi() * month(ts) / 12) AS sin_month,
       cos(2 * pi() * month(ts) / 12) AS cos_month,
       sin(2 * pi() * (isodow(ts) - 1) / 7) AS sin_dow,
       cos(2 * pi() * (isodow(ts) - 1) / 7) AS cos_dow,
       (isodow(ts) >= 6)::INTEGER AS is_weekend,
       temperature_2m * relative_humidity_2m AS heat_humidity,
       1 / (if(wind_speed_10m < 0, 0, wind_speed_10m) + 1e-8) AS stagnation,
       -wind_speed_10m * sin(radians(wind_direction_10m)) AS wind_u,
       -wind_speed_10m * cos(radians(wind_direction_10m)) AS wind_v,
       temperature_2m - dew_point_2m AS dewpoint_depression,
       p1 AS pressure_lag1, p2 AS pressure_lag2, p1 - p2 AS pressure_delta,
       COLUMNS('^pm25_lag_'),
       pm25_lag_1 - pm25_lag_2 AS pm25_delta_1_2,
       pm25_lag_2 - pm25_lag_3 AS pm25_delta_2_3,
       pm25_lag_3 - pm25_lag_6 AS pm25_delta_3_6,
       pm25_lag_6 - pm25_lag_12 AS pm25_delta_6_12,
       pm25_lag_12 - pm25_lag_24 AS pm25_delta_12_24,
       pm25_lag_24 - pm25_lag_48 AS pm25_delta_24_48,
       pm25_lag_48 - pm25_lag_72 AS pm25_delta_48_72,
       pm25_lag_72 - pm25_lag_168 AS pm25_delta_72_168,
       COLUMNS('^pm25_roll_')
FROM remembered
