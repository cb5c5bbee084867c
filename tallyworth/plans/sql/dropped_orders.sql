SELECT
    customer_id,
    order_date,
    order_value::DOUBLE AS order_value,
    order_qty_articles,
    CASE sign(order_value) * sign(order_qty_articles)
        WHEN 0 THEN 'zero'
        WHEN -1 THEN 'mixed'
        ELSE 'missing'
    END AS reason
FROM {day_totals}
WHERE customer_id IS NOT NULL AND NOT signs_agree
