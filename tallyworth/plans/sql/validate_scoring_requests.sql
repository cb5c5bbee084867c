WITH requests AS (
    SELECT
        request_id,
        customer_id,
        CASE WHEN isfinite(COLUMNS(* EXCLUDE (request_id, customer_id))::DOUBLE)
            THEN COLUMNS(* EXCLUDE (request_id, customer_id))
        END
    FROM scoring_requests
),
verdicts AS (
    SELECT
        request_id,
        customer_id,
        customer_id IS NULL AS no_customer,
        customer_id IS NOT NULL AND request_id < max(request_id) OVER (PARTITION BY customer_id) AS superseded,
        list_count([*COLUMNS(* EXCLUDE (request_id, customer_id))]) < 13 AS missing_input,
        recency < 0 OR recency > t AS recency_range,
        frequency_btyd <> frequency_dnn::HUGEINT - 1 AS frequency_mismatch,
        has_returned <> (cnt_returns > 0)::BIGINT AS return_flag,
        monetary_dnn <= 0 OR monetary_dnn > 15000 OR monetary_btyd <= 0 AS outside_training_range
    FROM requests
)
SELECT request_id, rule, customer_id
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (request_id, customer_id)) INTO NAME rule VALUE is_broken)
WHERE is_broken
