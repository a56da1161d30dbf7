WITH earlier AS (
    SELECT * FROM observations
    WHERE fetched_at < (SELECT max(fetched_at) - INTERVAL 168 HOUR FROM observations)
), stored AS (
    WITH observations AS (SELECT * FROM earlier)
    SELECT city, site_id, ts, list_value(*COLUMNS(* EXCLUDE (city, site_id, ts))) AS before
    FROM ({{build_features}})
), rebuilt AS (
    SELECT *, list_value(*COLUMNS(* EXCLUDE (city, site_id, ts))) AS after
    FROM ({{build_features}})
)
SELECT city, site_id, ts, if(before IS NULL, 'inserted', 'updated') AS action,
       pm2_5, pm25_lag_1, pm25_lag_168, pm25_roll_mean_24h
FROM rebuilt LEFT JOIN stored USING (city, site_id, ts)
WHERE before IS NULL
   OR list_bool_or([(value[1] IS NULL) <> (value[2] IS NULL) OR abs(value[1] - value[2]) > 1e-6
                    FOR value IN list_zip(before, after)])
