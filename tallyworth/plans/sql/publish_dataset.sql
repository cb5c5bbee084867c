SELECT 1 AS edition, * FROM (WITH invoice_lines AS {load_invoice_dump} SELECT * FROM {control_totals})
UNION ALL
SELECT 2, * FROM {control_totals}
