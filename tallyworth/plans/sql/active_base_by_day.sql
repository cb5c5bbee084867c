WITH active AS (
    SELECT DISTINCT customer_id, order_date + unnest(range(91))::INTEGER AS as_of
    FROM {day_totals}
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
compared AS (
    SELECT as_of, today.customer_id IS NOT NULL AS is_active, yesterday.customer_id IS NOT NULL AS was_active
    FROM active AS today
    FULL JOIN (SELECT customer_id, as_of + 1 AS as_of FROM active) AS yesterday USING (customer_id, as_of)
),
calendar AS (SELECT unnest(generate_series(DATE '2009-06-01', DATE '2011-12-12', INTERVAL 1 DAY))::DATE AS as_of)
SELECT
    as_of,
    count(*) FILTER (is_active) AS active,
    count(*) FILTER (is_active AND NOT was_active) AS gained,
    count(*) FILTER (was_active AND NOT is_active) AS lost
FROM calendar LEFT JOIN compared USING (as_of)
GROUP BY as_of
