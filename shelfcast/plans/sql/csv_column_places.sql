-- Where each required column first stands in each file; null if it is absent.
SELECT d.file_id, d.source_name, place, header, kind, min(column_no) AS column_no
FROM csv_drops d
JOIN csv_required_columns USING (source_name)
LEFT JOIN (FROM csv_fields WHERE record_no = 0) h
    ON h.file_id = d.file_id AND if(h.source_name = 'loss_rate', trim(field, ' '), field) = header
GROUP BY ALL
