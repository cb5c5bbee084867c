SELECT
    country,
    row_number() OVER (PARTITION BY country ORDER BY coalesce(sum(value), 0) DESC, customer_id)::INTEGER AS value_rank,
    customer_id,
    coalesce(sum(value), 0)::DOUBLE AS net_value,
    count(*) AS line_count
FROM {country_lines}
WHERE customer_id IS NOT NULL
GROUP BY country, customer_id
QUALIFY value_rank <= 10
