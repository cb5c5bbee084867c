SELECT
    ['country_month', 'country', 'month', 'all'][1 + grouping(country, order_month)] AS grouping_level,
    country,
    order_month,
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(value) FILTER (value > 0), 0)::DOUBLE AS gross_value,
    coalesce(sum(value) FILTER (value < 0), 0)::DOUBLE AS returned_value,
    coalesce(sum(value), 0)::DOUBLE AS net_value,
    coalesce(sum(value) FILTER (customer_id IS NULL), 0)::DOUBLE AS guest_value
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM {country_lines})
GROUP BY CUBE (country, order_month)
