WITH spellings AS (
    SELECT customer_id, day_text, order_date, sum(value) AS value
    FROM {valued_lines}
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    customer_id,
    count(*) FILTER (order_date < DATE '2011-08-08' AND value > 0) AS positive_days,
    max(order_date) AS latest_order,
    DATE '2011-12-12' - latest_order AS days_inactive,
    positive_days > 1 AS is_repeat,
    coalesce(days_inactive <= 90, false) AS is_active
FROM spellings
GROUP BY customer_id
