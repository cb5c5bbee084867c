WITH years AS (
    SELECT customer_id, order_date > DATE '2010-12-12' AS is_after, sum(value) AS spend
    FROM {purchase_days}
    WHERE order_date BETWEEN DATE '2009-12-13' AND DATE '2011-12-12'
    GROUP BY ALL
),
tiers AS (
    SELECT *, 1 + 5 * (rank() OVER (one_year ORDER BY spend) - 1) // count(*) OVER one_year AS tier
    FROM years
    WINDOW one_year AS (PARTITION BY is_after)
)
SELECT
    coalesce(earlier.tier, 0)::INTEGER AS tier_before,
    coalesce(later.tier, 0)::INTEGER AS tier_after,
    count(*) AS customers,
    coalesce(sum(earlier.spend), 0)::DOUBLE AS spend_before,
    coalesce(sum(later.spend), 0)::DOUBLE AS spend_after
FROM (FROM tiers WHERE NOT is_after) AS earlier FULL JOIN (FROM tiers WHERE is_after) AS later USING (customer_id)
GROUP BY ALL
