WITH cutoffs AS (SELECT DATE '2011-08-08' AS cutoff)
SELECT
    customer_id,
    CASE
        WHEN orders IS NULL THEN 'no_history'
        WHEN monetary_dnn <= 0 THEN 'not_positive'
        WHEN monetary_dnn > 15000 THEN 'above_limit'
        WHEN monetary_btyd <= 0 THEN 'no_repeat_value'
    END AS reason,
    monetary_dnn,
    monetary_btyd,
    target_monetary AS total_value
FROM {customer_targets} LEFT JOIN {order_histories} USING (customer_id)
WHERE reason IS NOT NULL
