WITH days AS (
    SELECT *, coalesce(order_date - lag(order_date) OVER by_date > 90, true) AS opens
    FROM {day_totals}
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    WINDOW by_date AS (PARTITION BY customer_id ORDER BY order_date)
),
spells AS (
    SELECT *, max(order_date) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY order_date) AS spell_start
    FROM days
)
SELECT
    customer_id,
    spell_start,
    max(order_date) AS spell_end,
    count(*) AS active_days,
    coalesce(sum(day_value), 0)::DOUBLE AS net_value,
    CASE WHEN spell_end + 91 <= DATE '2011-12-12' THEN spell_end + 91 END AS lapsed_on
FROM spells
GROUP BY customer_id, spell_start
