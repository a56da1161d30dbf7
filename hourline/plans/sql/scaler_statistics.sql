SELECT feature, if(feature = 'pm2_5', 'target', 'features') AS scaler, count(*) AS n_train,
       if(min(value) = max(value), min(value), avg(value)) AS mean,
       greatest(stddev_samp(value), 1e-8) AS std
FROM ({{design_cells}})
WHERE split = 'train'
GROUP BY feature
