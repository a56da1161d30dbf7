WITH pairs AS ({{forecast_pairs}}),
cutoffs AS (
    SELECT forecaster, city,
           list(predicted ORDER BY predicted DESC)[(95 * count(*) + 99) // 100] AS cutoff
    FROM pairs
    WHERE is_bad
    GROUP BY ALL
)
SELECT forecaster, city, count(*) FILTER (is_bad) AS n_bad, cutoff,
       if(cutoff IS NULL, NULL, count(*) FILTER (is_bad AND predicted >= cutoff)) AS caught,
       if(cutoff IS NULL, NULL, count(*) FILTER (NOT is_bad AND predicted >= cutoff))
           AS false_alerts,
       count(*) FILTER (is_bad AND alert) AS caught_default,
       count(*) FILTER (NOT is_bad AND alert) AS false_alerts_default
FROM pairs LEFT JOIN cutoffs USING (forecaster, city)
GROUP BY forecaster, city, cutoff
