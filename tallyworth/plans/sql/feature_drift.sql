WITH training AS {feature_values},
requested AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (request_id, customer_id))::DOUBLE FROM scoring_requests)
    ON COLUMNS(*) INTO NAME feature VALUE value
),
sides AS (
    SELECT feature, value, false AS is_request FROM training
    UNION ALL SELECT feature, value, true FROM requested WHERE isfinite(value)
),
tenths AS (
    SELECT feature, quantile_disc(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
    FROM training
    GROUP BY feature
),
binned AS (
    SELECT *, coalesce(len([edge FOR edge IN edges IF value - edge > 1e-9]), 0) AS bin
    FROM sides LEFT JOIN tenths USING (feature)
),
bins AS (
    SELECT
        feature,
        count(*) FILTER (NOT is_request) AS trained,
        count(*) FILTER (is_request) AS asked,
        sum(value) FILTER (NOT is_request) AS trained_sum,
        sum(value) FILTER (is_request) AS asked_sum,
        (trained + 0.5) / (sum(trained) OVER (PARTITION BY feature) + 5) AS training_share,
        (asked + 0.5) / (sum(asked) OVER (PARTITION BY feature) + 5) AS request_share
    FROM (SELECT feature, unnest(range(10)) AS bin FROM {feature_names} WHERE feature NOT LIKE 'target%')
    LEFT JOIN binned USING (feature, bin)
    GROUP BY feature, bin
)
SELECT
    feature,
    ((SELECT count(*) FROM scoring_requests) - sum(asked))::BIGINT AS missing_count,
    sum(trained_sum) / sum(trained) AS training_mean,
    sum(asked_sum) / sum(asked) AS request_mean,
    CASE WHEN sum(trained) > 0 AND sum(asked) > 0
        THEN sum((request_share - training_share) * ln(request_share / training_share))
    END AS psi
FROM bins
GROUP BY feature
