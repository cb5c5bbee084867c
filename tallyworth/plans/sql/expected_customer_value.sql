-- The hypergeometric series is summed term by term, in logarithms, with r=0.6, alpha=35, a=0.5 and b=5.5.
WITH buyers AS (
    SELECT *, frequency AS x, 126 / (35 + t + 126) AS z FROM {rfm_measures}
),
series AS (
    SELECT
        x,
        z,
        sum(exp(
            lgamma(0.6 + x + k) - lgamma(0.6 + x) + lgamma(5.5 + x + k) - lgamma(5.5 + x)
            - lgamma(5 + x + k) + lgamma(5 + x) - lgamma(k + 1) + k * ln(z) + (0.6 + x) * ln(1 - z)
        )) AS scaled_sum
    FROM (SELECT x, z, unnest(range(600)) AS k FROM (SELECT DISTINCT x, z FROM buyers))
    GROUP BY x, z
),
chances AS (
    SELECT
        *,
        CASE WHEN x = 0 THEN 1
            ELSE 1 / (1 + 0.5 / (4.5 + x) * exp(least((0.6 + x) * ln((35 + t) / (35 + recency)), 700)))
        END AS chance
    FROM buyers JOIN series USING (x, z)
)
SELECT
    customer_id,
    CASE WHEN chance < 1e-12 THEN 0 ELSE chance END AS p_alive,
    p_alive * (5 + x) / (0.5 - 1) * (1 - scaled_sum) AS expected_purchases,
    0.7 * (330 + monetary * x) / (0.7 * x + 2.4 - 1) AS expected_spend,
    expected_purchases * expected_spend AS expected_value
FROM chances
