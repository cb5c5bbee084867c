WITH invoice_lines AS {load_invoice_dump}
SELECT * FROM {features_from_invoices}
