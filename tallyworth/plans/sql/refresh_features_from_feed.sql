WITH all_lines AS (SELECT * FROM invoice_lines UNION ALL SELECT * FROM {feed_lines}),
earlier AS {features_from_invoices},
later AS (WITH invoice_lines AS (SELECT * FROM all_lines) SELECT * FROM {features_from_invoices})
SELECT
    customer_id,
    CASE WHEN earlier.t IS NULL THEN 'inserted' WHEN later.t IS NULL THEN 'deleted' ELSE 'updated' END AS change,
    earlier.monetary_dnn AS old_monetary_dnn,
    later.monetary_dnn AS new_monetary_dnn,
    earlier.frequency_dnn AS old_frequency_dnn,
    later.frequency_dnn AS new_frequency_dnn,
    earlier.target_monetary AS old_target_monetary,
    later.target_monetary AS new_target_monetary
FROM earlier FULL JOIN later USING (customer_id)
WHERE earlier IS DISTINCT FROM later
