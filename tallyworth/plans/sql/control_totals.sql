-- The rows, customers and value of the raw lines and of the two tables that follow from them.
SELECT
    'data_source' AS table_name,
    count(*) AS row_count,
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(value), 0)::DOUBLE AS total_value
FROM {valued_lines}
UNION ALL
SELECT 'data_cleaned', count(*), count(DISTINCT customer_id), coalesce(sum(order_value::DECIMAL(38, 2)), 0)::DOUBLE
FROM {clean_orders}
UNION ALL
SELECT 'features_n_target', count(*), count(customer_id), coalesce(sum(target_monetary::DECIMAL(38, 2)), 0)::DOUBLE
FROM {features_from_invoices}
