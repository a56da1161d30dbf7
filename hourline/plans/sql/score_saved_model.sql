WITH features AS ({{build_features}}), models AS ({{newest_model}})
SELECT city, site_id, ts, model_id, pm2_5,
       output * target_std + target_mean AS predicted, predicted >= 35.4 AS alert
FROM ({{model_outputs}})
