-- The days on which a known customer's lines net to more than zero.
SELECT customer_id, order_date, day_value AS value
FROM {day_totals}
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND day_value > 0
