SELECT
    customer_id,
    coalesce(sum(cents) FILTER (order_date <= DATE '2011-08-08'), 0) / 100 AS past_value,
    coalesce(sum(cents) FILTER (order_date > DATE '2011-08-08'), 0) / 100 AS future_value,
    coalesce(sum(cents) FILTER (order_date IS NULL), 0) / 100 AS undated_value,
    sum(cents) / 100 AS target_monetary,
    least(target_monetary, 100000) AS target_monetary_clipped,
    target_monetary > 100000 AS was_clipped
FROM {order_cents}
GROUP BY customer_id
