WITH invoice_lines AS {feed_lines}
SELECT * EXCLUDE (invoice_count) FROM {daily_orders} WHERE customer_id IS NOT NULL
