-- Every hour of every city's calendar.
SELECT city,
       unnest(generate_series(start_date::TIMESTAMP, end_date::TIMESTAMP, INTERVAL 1 HOUR)) AS ts
FROM cities
