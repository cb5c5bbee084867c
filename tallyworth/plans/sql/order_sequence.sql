SELECT
    customer_id,
    order_date,
    row_number() OVER by_date AS order_no,
    order_date - lag(order_date) OVER by_date AS days_since_previous,
    CASE WHEN order_no = 1 THEN 0 ELSE order_value END AS order_value_btyd,
    sum(cents) OVER by_date / 100 AS running_value
FROM {order_cents}
WHERE order_date IS NOT NULL
WINDOW by_date AS (PARTITION BY customer_id ORDER BY order_date)
