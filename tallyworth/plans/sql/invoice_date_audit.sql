SELECT
    regexp_replace(invoicedate, '[0-9]', '9', 'g') AS shape,
    count(*) AS line_count,
    count(*) FILTER (order_date IS NULL) AS undated_lines,
    count(*) FILTER (order_date > DATE '2011-12-12') AS future_lines,
    min(order_date) AS first_day,
    max(order_date) AS last_day,
    count(DISTINCT customer_id) AS customers
FROM {valued_lines}
GROUP BY ALL
