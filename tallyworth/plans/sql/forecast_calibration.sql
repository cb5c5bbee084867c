SELECT
    least(frequency, 10)::INTEGER AS frequency_band,
    count(*) AS customers,
    avg(expected_purchases) AS forecast_purchases,
    avg(holdout_frequency) AS actual_purchases,
    avg(expected_value) AS forecast_value,
    avg(holdout_value) AS actual_value,
    avg(abs(expected_value - holdout_value)) AS value_mae
FROM {expected_customer_value} JOIN {rfm_measures} USING (customer_id)
GROUP BY ALL
