WITH texts AS (
    FROM (SELECT * EXCLUDE (quantity, unitprice) FROM invoice_lines)
    UNPIVOT INCLUDE NULLS
        (cell FOR column_name IN (invoiceno, stockcode, description, invoicedate, customerid, country))
),
cells AS (
    SELECT column_name, cell, NULL::DOUBLE AS number FROM texts
    UNION ALL SELECT 'quantity', quantity::VARCHAR, quantity FROM invoice_lines
    UNION ALL SELECT
        'unitprice',
        CASE WHEN isnan(unitprice) THEN 'nan' WHEN unitprice = 0 THEN '0' ELSE unitprice::VARCHAR END,
        CASE WHEN isfinite(unitprice) THEN unitprice END
    FROM invoice_lines
),
names AS (
    SELECT
        unnest(['invoiceno', 'stockcode', 'description', 'invoicedate', 'customerid', 'country']) AS name,
        true AS is_text
    UNION ALL SELECT unnest(['quantity', 'unitprice']), false
)
SELECT
    name AS column_name,
    count(cells.column_name) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    CASE WHEN is_text THEN count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') END AS padded_count,
    CASE WHEN is_text THEN max(length(cell)) END AS max_length,
    CASE WHEN NOT is_text THEN count(*) FILTER (number < 0) END AS negative_count,
    min(number) AS min_value,
    max(number) AS max_value
FROM names LEFT JOIN cells ON cells.column_name = name
GROUP BY name, is_text
