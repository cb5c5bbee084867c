SELECT
    feature,
    count(value) AS row_count,
    count(*) FILTER (value = 0) AS zero_count,
    avg(value) AS mean_value,
    stddev_samp(value) AS stddev_value,
    min(value) AS min_value,
    quantile_disc(value, 0.25) AS p25,
    quantile_disc(value, 0.50) AS p50,
    quantile_disc(value, 0.75) AS p75,
    quantile_disc(value, 0.99) AS p99,
    max(value) AS max_value
FROM {feature_names} LEFT JOIN {feature_values} USING (feature)
GROUP BY feature
