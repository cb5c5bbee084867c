SELECT invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country
FROM {dump_records}
QUALIFY count(reason) OVER (PARTITION BY file_name) = 0
