WITH buyers AS (
    SELECT customer_id, DATE '2011-12-12' - max(order_date) AS idle_days, count(*) AS purchase_days, sum(value) AS value
    FROM {purchase_days}
    WHERE order_date <= DATE '2011-12-12'
    GROUP BY customer_id
)
SELECT
    customer_id,
    idle_days,
    purchase_days,
    value::DOUBLE AS total_value,
    (1 + 5 * (rank() OVER (ORDER BY idle_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY value) - 1) // count(*) OVER ())::INTEGER AS m_score,
    concat(r_score, f_score, m_score) AS segment
FROM buyers
