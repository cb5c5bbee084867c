-- Each customer's value in the 126 days after each date of the table `cutoffs`, and in the 126 days up to it.
SELECT
    cutoff,
    customer_id,
    sum(cents) FILTER (order_date > cutoff) / 100 AS value_after,
    sum(cents) FILTER (order_date <= cutoff) / 100 AS value_before
FROM {order_cents} JOIN cutoffs ON order_date > cutoff - 126 AND order_date <= cutoff + 126
GROUP BY ALL
