SELECT record_id, file_name, csv_line, reason FROM {dump_records} WHERE reason IS NOT NULL
