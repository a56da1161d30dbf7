-- The latest reading of each series and whole hour, with null for values that are not finite.
SELECT city, site_id, ts, reading_id, fetched_at,
       if(isfinite(COLUMNS(* EXCLUDE (city, site_id, ts, reading_id, fetched_at))),
          COLUMNS(* EXCLUDE (city, site_id, ts, reading_id, fetched_at)), NULL)
FROM observations
WHERE ts = date_trunc('hour', ts)
QUALIFY row_number() OVER (PARTITION BY city, site_id, ts ORDER BY reading_id DESC) = 1
