-- Each non-empty line of the dump with its fields, and the reason if it is a bad record.
WITH split AS (
    SELECT
        *,
        regexp_full_match(csv_line || ',', '(("([^"\r\n]|"")*"|[^",\r\n]*),){8}') AS has_eight_fields,
        [
            nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM invoice_dump
    WHERE csv_line <> ''
)
SELECT
    record_id,
    file_name,
    csv_line,
    fields[1] AS invoiceno,
    fields[2] AS stockcode,
    fields[3] AS description,
    TRY_CAST(fields[4] AS BIGINT) AS quantity,
    fields[5] AS invoicedate,
    TRY_CAST(fields[6] AS DOUBLE) AS unitprice,
    fields[7] AS customerid,
    fields[8] AS country,
    CASE
        WHEN NOT has_eight_fields THEN 'fields'
        WHEN fields[4] IS NOT NULL AND (quantity IS NULL OR NOT regexp_full_match(fields[4], '[+-]?[0-9]+'))
            THEN 'quantity'
        WHEN NOT regexp_full_match(fields[6], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'unitprice'
    END AS reason
FROM split
