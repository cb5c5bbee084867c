WITH lines AS (
    SELECT *, false AS is_fed FROM {valued_lines}
    UNION ALL (WITH invoice_lines AS {feed_lines} SELECT *, true FROM {valued_lines})
)
SELECT
    customer_id,
    order_date,
    round(sum(value), 2)::DOUBLE AS order_value,
    sum(quantity)::BIGINT AS order_qty_articles,
    count(*) AS line_count,
    CASE WHEN bool_and(is_fed) THEN 'inserted' WHEN bool_or(is_fed) THEN 'updated' ELSE 'unchanged' END AS change
FROM lines
WHERE customer_id IS NOT NULL
GROUP BY ALL
