SELECT
    least(frequency + 1, 10)::INTEGER AS frequency_band,
    least((t - recency) // 30, 12)::INTEGER AS idle_band,
    count(*) AS customers,
    count(*) FILTER (holdout_frequency > 0) AS came_back,
    came_back / customers AS came_back_share,
    avg(holdout_value) AS mean_future_value
FROM {rfm_measures}
GROUP BY frequency_band, idle_band
