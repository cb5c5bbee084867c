WITH thresholds AS (
    SELECT active_days, unnest([1, 2, 3, 5])::BIGINT AS min_days
    FROM (SELECT unnest([30, 60, 90, 180, 365])::BIGINT AS active_days)
),
days AS (SELECT * FROM {day_totals} JOIN {customer_eligibility} USING (customer_id))
SELECT
    active_days,
    min_days,
    count(DISTINCT customer_id) AS customers,
    count(*) FILTER (signs_agree) AS order_count,
    coalesce(sum(order_value) FILTER (signs_agree), 0)::DOUBLE AS total_value
FROM thresholds LEFT JOIN days ON days_inactive <= active_days AND positive_days >= min_days
GROUP BY ALL
