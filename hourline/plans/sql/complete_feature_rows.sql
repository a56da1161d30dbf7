-- The keys, PM2.5 and features of the rows in which none of them is null.
SELECT *
FROM (SELECT * EXCLUDE (pm10, nitrogen_dioxide, ozone) FROM ({{build_features}}))
WHERE COLUMNS(*) IS NOT NULL
