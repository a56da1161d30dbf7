WITH pairs AS ({{forecast_pairs}}),
axes AS (
    SELECT forecaster,
           if(min(pm2_5) = max(pm2_5), 0.5, 0)::DOUBLE AS x_margin,
           if(min(predicted) = max(predicted), 0.5, 0)::DOUBLE AS y_margin,
           min(pm2_5) - x_margin AS x_low, (max(pm2_5) + x_margin - x_low) / 60 AS x_step,
           min(predicted) - y_margin AS y_low, (max(predicted) + y_margin - y_low) / 34 AS y_step
    FROM pairs
    GROUP BY forecaster
), placed AS (
    SELECT axes.*, (pm2_5 - x_low) / x_step AS u, (predicted - y_low) / y_step AS v,
           (u - floor(u + 0.5)) ** 2 + 3 * (v - floor(v + 0.5)) ** 2
               < (u - (floor(u) + 0.5)) ** 2 + 3 * (v - (floor(v) + 0.5)) ** 2 AS at_corner,
           if(at_corner, floor(u + 0.5), floor(u) + 0.5) AS a,
           if(at_corner, floor(v + 0.5), floor(v) + 0.5) AS b
    FROM pairs JOIN axes USING (forecaster)
)
SELECT forecaster, (2 * a)::INTEGER AS cell_x, (2 * b)::INTEGER AS cell_y,
       x_low + a * x_step AS centre_actual, y_low + b * y_step AS centre_predicted,
       count(*) AS n_samples
FROM placed
GROUP BY ALL
