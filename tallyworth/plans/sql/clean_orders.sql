SELECT customer_id, order_date, order_value::DOUBLE AS order_value, order_qty_articles
FROM {day_totals} JOIN {customer_eligibility} USING (customer_id)
WHERE is_repeat AND is_active AND signs_agree
