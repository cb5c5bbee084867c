WITH cutoffs AS (SELECT DATE '2011-08-08' AS cutoff)
SELECT inputs.*, target_monetary_clipped, target_monetary
FROM {model_inputs} AS inputs JOIN {customer_targets} USING (customer_id)
