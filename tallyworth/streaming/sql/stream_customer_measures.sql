WITH cutoffs AS (SELECT max(order_date) AS cutoff FROM order_days)
SELECT
    customer_id, first_order, latest_order, orders AS frequency_dnn, recency, monetary_dnn, monetary_btyd, cnt_returns
FROM {order_histories}
