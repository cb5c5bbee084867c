-- The totals of each customer and day, and whether value and quantity agree in sign.
SELECT
    customer_id,
    order_date,
    sum(value) AS day_value,
    round(sum(value), 2) AS order_value,
    sum(quantity)::BIGINT AS order_qty_articles,
    count(*) AS line_count,
    count(DISTINCT invoiceno) AS invoice_count,
    coalesce(sign(round(sum(value), 2)) * sign(sum(quantity)) = 1, false) AS signs_agree
FROM {valued_lines}
GROUP BY customer_id, order_date
