-- The cache's lines other than headers and empty ones, split into fields and judged.
WITH split_lines AS (
    SELECT city, site_id, line_no, string_split(line, ',') AS fields,
           try_strptime(left(line, 19), '%Y-%m-%d %H:%M:%S') AS ts
    FROM (SELECT *, regexp_replace(csv_line, '\r$', '') AS line FROM cache_lines)
    WHERE line <> '' AND NOT starts_with(line, 'timestamp,')
)
SELECT *,
       len(fields) = 16 AND fields[16] = city AND ts IS NOT NULL
       AND regexp_full_match(fields[1], '\d{4}-\d\d-\d\d \d\d:00:00[+-]([01]\d|2[0-3]):[0-5]\d')
       AND list_bool_and([
           field = '' OR regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                         AND isfinite(try_cast(field AS DOUBLE)) IS TRUE
           FOR field IN fields[2:15]]) AS is_good
FROM split_lines
