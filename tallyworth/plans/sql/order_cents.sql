-- The cleaned orders with their value in whole cents.
SELECT *, round(order_value * 100)::HUGEINT AS cents FROM order_days
