WITH known AS (
    SELECT *
    FROM (SELECT * EXCLUDE (reading_id, fetched_at) FROM ({{current_readings}}))
    UNPIVOT (value FOR variable IN (COLUMNS(* EXCLUDE (city, site_id, ts))))
), errors AS (
    SELECT city, variable,
           lag(value) OVER along - value AS carry,
           carry + (lead(value) OVER along - lag(value) OVER along)
               * epoch(ts - lag(ts) OVER along) / epoch(lead(ts) OVER along - lag(ts) OVER along)
               AS linear
    FROM known
    WINDOW along AS (PARTITION BY city, site_id, variable ORDER BY ts)
)
SELECT city, variable, count(*) AS n_tested,
       avg(abs(linear)) AS mae_linear, sqrt(avg(linear * linear)) AS rmse_linear,
       avg(abs(carry)) AS mae_carry, sqrt(avg(carry * carry)) AS rmse_carry
FROM errors
WHERE linear IS NOT NULL
GROUP BY ALL
