WITH pairs AS ({{forecast_pairs}}),
bins AS (
    SELECT forecaster, count(*) AS n_pairs,
           if(min(residual) = max(residual), 0.5, 0)::DOUBLE AS margin,
           min(residual) - margin AS low, (max(residual) + margin - low) / 60 AS width,
           unnest(range(60))::INTEGER AS bin
    FROM pairs
    GROUP BY forecaster
)
SELECT bins.forecaster, bin, low + bin * width AS bin_low, bin_low + width AS bin_high,
       count(residual) AS n_samples, n_samples / width / n_pairs AS density
FROM bins
LEFT JOIN pairs
  ON pairs.forecaster = bins.forecaster AND least(floor((residual - low) / width), 59) = bin
GROUP BY bins.forecaster, bin, low, width, n_pairs
