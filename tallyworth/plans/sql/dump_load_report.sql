WITH invoice_lines AS {dump_records}
SELECT
    file_name,
    count(record_id) AS records,
    count(reason) AS bad_records,
    min(record_id) FILTER (reason IS NOT NULL) AS first_bad_record,
    count(reason) = 0 AS accepted,
    count(DISTINCT customerid) FILTER (reason IS NULL) AS customers,
    coalesce(sum(value) FILTER (reason IS NULL), 0)::DOUBLE AS total_value
FROM (SELECT DISTINCT file_name FROM invoice_dump) LEFT JOIN {valued_lines} USING (file_name)
GROUP BY file_name
