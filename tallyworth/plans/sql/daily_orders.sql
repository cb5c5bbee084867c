SELECT customer_id, order_date, order_value::DOUBLE AS order_value, order_qty_articles, line_count, invoice_count
FROM {day_totals}
