WITH ids AS (
    SELECT
        regexp_replace(trim(customer_id, ' '), '\.0$', '') AS plain_id,
        customer_id,
        count(*) AS line_count,
        coalesce(sum(value), 0)::DOUBLE AS net_value
    FROM {valued_lines}
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT *, count(*) OVER (PARTITION BY plain_id) AS spellings FROM ids QUALIFY spellings > 1
