-- The inputs of the value model. Quotients are rounded in integers, so that exact halves go away from zero.
SELECT
    customer_id,
    monetary_dnn,
    monetary_btyd,
    orders AS frequency_dnn,
    orders - 1 AS frequency_btyd,
    recency,
    t,
    ((200 * recency + orders) // (2 * orders)) / 100 AS time_between,
    ((2 * history_cents + orders) // (2 * orders)) / 100 AS avg_basket_value,
    sign(articles) * ((200 * abs(articles) + orders) // (2 * orders)) / 100 AS avg_basket_size,
    cnt_returns,
    least(cnt_returns, 1) AS has_returned,
    least(frequency_btyd, 600) AS frequency_btyd_clipped,
    least(((2 * repeat_cents + frequency_btyd) // (2 * frequency_btyd)) / 100, 100000) AS monetary_btyd_clipped
FROM {order_histories}
WHERE history_cents BETWEEN 1 AND 15000 * 100 AND repeat_cents > 0
