-- Each customer's measures at each date of the table `cutoffs`, which the including statement defines.
SELECT
    cutoff,
    customer_id,
    count(*) AS orders,
    sum(cents) AS history_cents,
    sum(cents) - arg_min(cents, order_date) AS repeat_cents,
    sum(order_qty_articles) AS articles,
    history_cents / 100 AS monetary_dnn,
    repeat_cents / (100 * greatest(orders - 1, 1)) AS monetary_btyd,
    min(order_date) AS first_order,
    max(order_date) AS latest_order,
    latest_order - first_order AS recency,
    cutoff - first_order AS t,
    count(*) FILTER (cents < 100) AS cnt_returns
FROM {order_cents} JOIN cutoffs ON order_date <= cutoff
GROUP BY cutoff, customer_id
