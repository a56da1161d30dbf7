WITH hourly AS ({{current_readings}}),
features AS ({{hourly_features}}),
models AS ({{newest_model}})
SELECT city, site_id, ts, model_id,
       output * target_std + target_mean AS predicted, predicted >= 35.4 AS alert
FROM ({{model_outputs}})
