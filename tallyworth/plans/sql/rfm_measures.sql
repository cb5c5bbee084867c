WITH purchases AS {purchase_days},
history AS (
    SELECT
        customer_id,
        count(*) - 1 AS frequency,
        max(order_date) - min(order_date) AS recency,
        DATE '2011-08-08' - min(order_date) AS t,
        (sum(value) - first(value ORDER BY order_date))::DOUBLE / greatest(frequency, 1) AS monetary
    FROM purchases
    WHERE order_date <= DATE '2011-08-08'
    GROUP BY customer_id
),
holdout AS (
    SELECT customer_id, count(*) AS days, sum(value)::DOUBLE AS value
    FROM purchases
    WHERE order_date BETWEEN DATE '2011-08-09' AND DATE '2011-12-12'
    GROUP BY customer_id
)
SELECT history.*, coalesce(days, 0) AS holdout_frequency, coalesce(value, 0) AS holdout_value
FROM history LEFT JOIN holdout USING (customer_id)
