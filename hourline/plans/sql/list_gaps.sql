WITH cells AS (
    SELECT *, count(value) OVER (PARTITION BY city, site_id, variable ORDER BY ts) AS values_so_far
    FROM ({{readings_on_calendar}})
    UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (city, site_id, ts))))
), gaps AS (
    SELECT city, site_id, variable, min(ts) AS gap_start, max(ts) AS gap_end, count(*) AS n_hours
    FROM cells
    WHERE value IS NULL
    GROUP BY city, site_id, variable, values_so_far
)
SELECT gaps.*,
       CASE WHEN gap_start = start_date AND gap_end = end_date THEN 'whole'
            WHEN gap_start = start_date THEN 'leading'
            WHEN gap_end = end_date THEN 'trailing'
            ELSE 'inner' END AS kind
FROM gaps JOIN cities USING (city)
