-- Each invoice line with its day and its exact value.
SELECT
    *,
    customerid AS customer_id,
    substr(invoicedate, 1, 8) AS day_text,
    CASE
        WHEN regexp_full_match(trim(day_text, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
            THEN try_strptime(trim(day_text, ' '), '%m/%d/%y')::DATE
    END AS order_date,
    TRY_CAST(unitprice::VARCHAR AS DECIMAL(19, 6)) * quantity::DECIMAL(19, 0) AS value
FROM invoice_lines
