WITH cutoffs AS (
    SELECT unnest(generate_series(DATE '2010-08-08', DATE '2011-08-08', INTERVAL 3 MONTH))::DATE AS cutoff
),
forecasts AS (
    SELECT
        cutoff,
        coalesce(value_after, 0) AS actual,
        unnest(['last_period', 'run_rate']) AS method,
        unnest([coalesce(value_before, 0), monetary_dnn * 126 / greatest(t, 126)]) AS forecast
    FROM {order_histories} LEFT JOIN {horizon_values} USING (cutoff, customer_id)
)
SELECT
    cutoff,
    method,
    count(*) AS customers,
    avg(actual) AS mean_actual,
    avg(forecast) AS mean_forecast,
    avg(abs(forecast - actual)) AS mae,
    sqrt(avg((forecast - actual) ** 2)) AS rmse
FROM forecasts
GROUP BY ALL
