WITH hours AS ({{calendar_hours}}),
readings AS (
    SELECT city, site_id, reading_id, ts, fetched_at, count(*) AS copies
    FROM observations
    GROUP BY ALL
), classified AS (
    SELECT readings.*,
           CASE WHEN readings.ts IS NULL THEN 'no_time'
                WHEN readings.ts <> date_trunc('hour', readings.ts) THEN 'off_hour'
                WHEN hours.ts IS NULL THEN 'outside'
                WHEN reading_id < max(reading_id) OVER (PARTITION BY city, site_id, readings.ts)
                THEN 'superseded'
                ELSE 'current' END AS class
    FROM readings LEFT JOIN hours USING (city, ts)
)
SELECT city, site_id,
       sum(copies)::BIGINT AS n_rows,
       sum(copies - 1)::BIGINT AS n_repeated,
       count(*) FILTER (class = 'no_time') AS n_no_time,
       count(*) FILTER (class = 'off_hour') AS n_off_hour,
       count(*) FILTER (class = 'outside') AS n_outside,
       count(*) FILTER (class = 'superseded') AS n_superseded,
       count(*) FILTER (class = 'current') AS n_current,
       (SELECT count(*) FROM hours WHERE hours.city = classified.city) - n_current
           AS n_missing_hours,
       count(*) FILTER (fetched_at > ts + INTERVAL 48 HOUR) AS n_late
FROM classified
GROUP BY city, site_id
