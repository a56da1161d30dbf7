-- The complete feature rows, each with its split.
SELECT *,
       CASE WHEN row_number() OVER in_time <= floor(count(*) OVER () * 0.7::DOUBLE) THEN 'train'
            WHEN row_number() OVER in_time <= floor(count(*) OVER () * 0.85::DOUBLE) THEN 'val'
            ELSE 'test' END AS split
FROM ({{complete_feature_rows}})
WINDOW in_time AS (ORDER BY ts, city, site_id)
