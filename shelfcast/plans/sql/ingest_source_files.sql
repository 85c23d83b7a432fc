SELECT source_name, count(file_id) AS files_received,
       count(*) FILTER (status <> 'ok') AS files_rejected,
       count(*) FILTER (status = 'ok' AND records IS NULL) AS files_unreadable,
       count(records) AS files_loaded, coalesce(sum(records), 0)::BIGINT AS records_loaded
FROM (SELECT DISTINCT source_name FROM csv_required_columns)
LEFT JOIN csv_structure_check USING (source_name)
LEFT JOIN (SELECT file_id, count(*) AS records FROM csv_readable_records GROUP BY file_id) USING (file_id)
GROUP BY source_name
