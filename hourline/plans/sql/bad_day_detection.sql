WITH site_days AS (
    SELECT forecaster, city, avg(residual) AS error,
           round(avg(pm2_5), 6) >= 35.4 AS truly, round(avg(predicted), 6) >= 35.4 AS announced
    FROM ({{forecast_pairs}})
    GROUP BY forecaster, city, site_id, ts::DATE
)
SELECT forecaster, city, count(*) AS n_site_days,
       count(*) FILTER (truly AND announced) AS tp,
       count(*) FILTER (NOT truly AND announced) AS fp,
       count(*) FILTER (truly AND NOT announced) AS fn,
       count(*) FILTER (NOT truly AND NOT announced) AS tn,
       tp / (tp + fn + 1e-8) AS recall_bad, sqrt(avg(error ** 2)) AS rmse_daily
FROM site_days
GROUP BY forecaster, city
