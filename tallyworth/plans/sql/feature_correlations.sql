WITH names AS (SELECT feature FROM {feature_names} WHERE feature <> 'target_monetary'),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b FROM names AS a JOIN names AS b ON a.feature < b.feature
),
ranked AS (
    SELECT *, (rank() OVER by_value + count(*) OVER by_value) / 2 AS mean_rank
    FROM {feature_values}
    WINDOW by_value AS (PARTITION BY feature ORDER BY round(value, 6))
),
correlations AS (
    SELECT
        a.feature AS feature_a,
        b.feature AS feature_b,
        corr(a.value, b.value) AS pearson,
        corr(a.mean_rank, b.mean_rank) AS spearman
    FROM ranked AS a JOIN ranked AS b USING (customer_id)
    GROUP BY ALL
    HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value)
)
SELECT * FROM pairs LEFT JOIN correlations USING (feature_a, feature_b)
