WITH customers AS (
    SELECT min(order_date, 2) AS first_days
    FROM {purchase_days}
    WHERE order_date <= DATE '2011-12-12'
    GROUP BY customer_id
),
durations AS (
    SELECT
        coalesce(first_days[2], DATE '2011-12-12') - first_days[1] AS duration_days,
        sum(count(*)) OVER (ORDER BY duration_days DESC)::BIGINT AS at_risk,
        count(first_days[2]) AS repurchased,
        count(*) - repurchased AS censored
    FROM customers
    GROUP BY duration_days
)
SELECT *, product(1 - repurchased / at_risk) OVER (ORDER BY duration_days) AS survival FROM durations
