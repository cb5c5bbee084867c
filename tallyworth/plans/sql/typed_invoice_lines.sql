SELECT
    invoiceno,
    stockcode,
    customer_id,
    order_date,
    invoicedate IS NOT NULL AND order_date IS NULL AS bad_date,
    quantity,
    value::DOUBLE AS line_value
FROM {valued_lines}
