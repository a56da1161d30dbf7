SELECT DISTINCT forecaster, predicted AS cutoff,
       count(*) FILTER (is_bad) OVER alerted AS tp,
       count(*) FILTER (NOT is_bad) OVER alerted AS fp,
       count(*) FILTER (is_bad) OVER (PARTITION BY forecaster) - tp AS fn,
       count(*) FILTER (NOT is_bad) OVER (PARTITION BY forecaster) - fp AS tn,
       tp / (tp + fp) AS "precision",
       tp / greatest(tp + fn, 1) AS recall
FROM ({{forecast_pairs}})
WINDOW alerted AS (PARTITION BY forecaster ORDER BY predicted DESC)
