WITH customers AS (
    SELECT coalesce(sum(value), 0) AS value FROM {valued_lines} WHERE customer_id IS NOT NULL GROUP BY customer_id
),
placed AS (
    SELECT value, ceil(100 * row_number() OVER (ORDER BY value DESC) / count(*) OVER ())::INTEGER AS top_percent
    FROM customers
)
SELECT
    top_percent,
    count(*) AS customers,
    sum(value)::DOUBLE AS total_value,
    min(value)::DOUBLE AS min_value,
    sum(sum(value)) OVER (ORDER BY top_percent) / nullif(sum(sum(value)) OVER (), 0) AS cumulative_share
FROM placed
GROUP BY top_percent
