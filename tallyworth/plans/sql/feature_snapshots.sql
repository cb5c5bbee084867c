WITH cutoffs AS (SELECT unnest(generate_series(DATE '2010-01-08', DATE '2011-08-08', INTERVAL 1 MONTH))::DATE AS cutoff)
SELECT
    cutoff,
    customer_id,
    monetary_dnn,
    monetary_btyd,
    orders AS frequency_dnn,
    recency,
    t,
    cnt_returns,
    coalesce(value_after, 0) AS future_value
FROM {order_histories} LEFT JOIN {horizon_values} USING (cutoff, customer_id)
