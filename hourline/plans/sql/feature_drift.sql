SELECT split, if(feature = 'pm2_5', 'target', feature) AS feature, count(*) AS n_rows,
       avg(z) AS mean_z, stddev_samp(z) AS std_z, min(z) AS min_z, max(z) AS max_z
FROM (
    SELECT split, feature, (value - mean) / std AS z
    FROM ({{design_cells}}) JOIN ({{scaler_statistics}}) USING (feature)
    WHERE NOT starts_with(feature, 'city_')
)
GROUP BY ALL
