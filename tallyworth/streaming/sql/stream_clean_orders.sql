-- However the lines arrive, the stream ends with the table that the batch job writes.
SELECT * FROM {clean_orders}
