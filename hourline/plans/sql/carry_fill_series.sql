SELECT city, site_id, ts,
       coalesce(arg_max(COLUMNS(* EXCLUDE (city, site_id, ts)), ts) OVER so_far,
                arg_min(COLUMNS(* EXCLUDE (city, site_id, ts)), ts) OVER to_come),
       date_diff('hour', coalesce(max(if(pm2_5 IS NULL, NULL, ts)) OVER so_far,
                                  min(if(pm2_5 IS NULL, NULL, ts)) OVER to_come), ts)
           AS pm2_5_age_hours
FROM ({{readings_on_calendar}})
WINDOW so_far AS (PARTITION BY city, site_id ORDER BY ts),
       to_come AS (PARTITION BY city, site_id ORDER BY ts DESC)
