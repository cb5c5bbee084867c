WITH order_days AS {clean_orders}
SELECT * FROM {customer_features}
