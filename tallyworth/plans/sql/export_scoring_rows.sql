WITH cutoffs AS (SELECT DATE '2011-12-12' AS cutoff)
SELECT * FROM {model_inputs}
