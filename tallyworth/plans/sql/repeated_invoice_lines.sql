WITH numbered AS (
    SELECT
        customer_id,
        value,
        row_number() OVER (
            PARTITION BY invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country
        ) AS copy_no
    FROM {valued_lines}
)
SELECT
    customer_id,
    count(*) FILTER (copy_no = 2) AS repeated_groups,
    count(*) FILTER (copy_no > 1) AS surplus_lines,
    coalesce(sum(value) FILTER (copy_no > 1), 0)::DOUBLE AS surplus_value,
    coalesce(sum(value), 0)::DOUBLE AS total_value
FROM numbered
GROUP BY customer_id
HAVING surplus_lines > 0
