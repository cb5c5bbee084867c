-- The training table with one row per customer and numeric column.
UNPIVOT (SELECT customer_id, COLUMNS(* EXCLUDE (customer_id))::DOUBLE FROM {customer_features})
ON COLUMNS(* EXCLUDE (customer_id)) INTO NAME feature VALUE value
