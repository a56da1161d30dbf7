WITH hours AS ({{calendar_hours}}),
expected AS (
    SELECT city, count(ts) AS n_hours FROM cities LEFT JOIN hours USING (city) GROUP BY city
), counted AS (
    SELECT city, site_id,
           count(DISTINCT hours.ts) FILTER (is_good) AS n_found,
           count(*) FILTER (NOT is_good) AS n_bad,
           count(*) FILTER (is_good) - count(DISTINCT lines.ts) FILTER (is_good) AS n_repeated
    FROM ({{checked_cache_lines}}) lines LEFT JOIN hours USING (city, ts)
    GROUP BY ALL
)
SELECT city, site_id, coalesce(n_hours, 0) AS expected_hours, coalesce(n_found, 0) AS found_hours,
       coalesce(n_bad, 0) AS bad_lines, coalesce(n_repeated, 0) AS repeated_lines,
       CASE WHEN site_id IS NULL THEN 'missing'
            WHEN n_hours IS NULL THEN 'unlisted'
            WHEN found_hours < expected_hours THEN 'incomplete'
            WHEN bad_lines + repeated_lines > 0 THEN 'untidy'
            ELSE 'ok' END AS status
FROM (SELECT DISTINCT city, site_id FROM cache_lines)
LEFT JOIN counted USING (city, site_id)
FULL JOIN expected USING (city)
