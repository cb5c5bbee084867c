WITH examined AS (
    SELECT
        *,
        split_part(trim(invoicedate, ' '), ' ', 1) AS word,
        CASE
            WHEN regexp_full_match(word, '\d{4}-\d\d-\d\d') THEN try_strptime(word, '%Y-%m-%d')
            WHEN regexp_full_match(word, '\d\d?/\d\d?/\d{4}') THEN try_strptime(word, '%m/%d/%Y')
            WHEN regexp_full_match(word, '\d\d?/\d\d?/\d\d') THEN try_strptime(word, '%m/%d/%y')
        END::DATE AS meant,
        coalesce(year(meant) BETWEEN 1969 AND 2068, false) AS is_readable
    FROM {valued_lines}
),
counts AS (
    SELECT
        customer_id,
        count(*) AS line_count,
        count(*) FILTER (is_readable AND meant IS DISTINCT FROM order_date) AS mended_lines,
        count(*) FILTER (NOT is_readable AND invoicedate IS NOT NULL) AS quarantined_lines
    FROM examined
    GROUP BY customer_id
),
rebuilt AS (
    WITH invoice_lines AS (
        SELECT invoiceno, quantity, strftime(meant, '%m/%d/%y') AS invoicedate, unitprice, customerid
        FROM examined
        WHERE is_readable OR examined.invoicedate IS NULL
    )
    SELECT * FROM {features_from_invoices}
)
SELECT counts.*, monetary_dnn, frequency_dnn, recency, target_monetary
FROM counts LEFT JOIN rebuilt USING (customer_id)
