-- One row per design row and term (feature, city dummy or target), unscaled and with its split.
WITH split_rows AS ({{split_rows}}),
categories AS (
    SELECT DISTINCT city AS category FROM ({{readings_on_calendar}}) WHERE city <> 'velmora'
)
SELECT *
FROM split_rows UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (city, site_id, ts, split))))
UNION ALL
SELECT city, site_id, ts, split, 'city_' || category, (city = category)::DOUBLE
FROM split_rows, categories
