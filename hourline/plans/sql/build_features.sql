WITH hourly AS ({{complete_series}})
SELECT * FROM ({{hourly_features}})
