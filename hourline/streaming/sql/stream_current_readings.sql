SELECT city, site_id, ts, reading_id, fetched_at, n_versions,
       * EXCLUDE (city, site_id, ts, reading_id, fetched_at, n_versions)
FROM ({{current_readings}})
JOIN (
    SELECT city, site_id, ts, count(DISTINCT reading_id) AS n_versions FROM observations GROUP BY ALL
) USING (city, site_id, ts)
