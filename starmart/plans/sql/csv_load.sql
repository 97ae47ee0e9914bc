SELECT file_id, record_number, table_name, fields
FROM csv_records
JOIN csv_file_audit USING (file_id)
WHERE status = 'ok' AND record_number > 0
