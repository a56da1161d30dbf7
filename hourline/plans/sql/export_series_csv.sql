SELECT city, site_id, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
       sum(14 - list_count(numbers))::BIGINT AS empty_fields, avg(pm2_5) AS mean_pm2_5
FROM (
    SELECT *, list_value(*COLUMNS(* EXCLUDE (city, site_id, ts, observed))) AS numbers
    FROM ({{complete_series}})
)
GROUP BY ALL
