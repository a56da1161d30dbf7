WITH pairs AS ({{forecast_pairs}}),
spread AS (
    SELECT forecaster, min(residual) AS low, max(residual) AS high, avg(residual) AS mean,
           stddev_pop(residual) AS std, stddev_samp(residual) * pow(count(*), -0.2) AS bandwidth
    FROM pairs
    GROUP BY forecaster
    HAVING low < high
)
SELECT forecaster, 'normal' AS curve, point_no::INTEGER AS point_no,
       low + (high - low) * point_no / 299 AS x,
       exp(-0.5 * ((x - mean) / std) ** 2) / (std * sqrt(2 * pi())) AS density
FROM spread, range(300) points(point_no)
UNION ALL
SELECT forecaster, 'kde', point_no::INTEGER, x,
       avg(exp(-0.5 * ((x - residual) / bandwidth) ** 2) / (bandwidth * sqrt(2 * pi())))
FROM (SELECT *, low + (high - low) * point_no / 199 AS x FROM spread, range(200) points(point_no))
JOIN pairs USING (forecaster)
GROUP BY ALL
