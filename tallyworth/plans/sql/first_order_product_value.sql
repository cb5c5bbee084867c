WITH newcomers AS (
    SELECT customer_id, min(order_date) AS first_day
    FROM {purchase_days}
    GROUP BY customer_id
    HAVING first_day <= DATE '2010-12-12'
),
followed AS (
    SELECT
        customer_id,
        first_day,
        count(*) FILTER (order_date - first_day BETWEEN 1 AND 365 AND day_value > 0) > 0 AS came_back,
        least(coalesce(sum(day_value) FILTER (order_date - first_day BETWEEN 1 AND 365), 0), 100000) AS later_value
    FROM newcomers JOIN {day_totals} USING (customer_id)
    GROUP BY customer_id, first_day
),
first_products AS (
    SELECT DISTINCT customer_id, stockcode, came_back, later_value
    FROM followed JOIN {valued_lines} USING (customer_id)
    WHERE order_date = first_day AND quantity > 0 AND stockcode IS NOT NULL
)
SELECT
    stockcode,
    count(*) AS customers,
    avg(came_back::INT) AS repeat_share,
    avg(later_value) AS mean_later_value,
    avg(later_value) / nullif((SELECT avg(later_value) FROM followed), 0) AS value_index
FROM first_products
GROUP BY stockcode
