SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    CASE
        WHEN customer_id IS NULL THEN 'no_customer'
        WHEN NOT is_repeat THEN 'not_repeat'
        WHEN NOT is_active THEN 'inactive'
        WHEN NOT signs_agree THEN 'sign'
        ELSE 'kept'
    END AS fate,
    sum(line_count)::BIGINT AS line_count,
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(day_value), 0)::DOUBLE AS total_value
FROM {day_totals} LEFT JOIN {customer_eligibility} USING (customer_id)
GROUP BY ALL
