WITH sizes AS (
    SELECT file_id, max(record_no) AS records FROM csv_fields GROUP BY file_id
), gaps AS (
    SELECT file_id, coalesce(string_agg(header, '|' ORDER BY place) FILTER (column_no IS NULL), '') AS missing
    FROM csv_column_places GROUP BY file_id
)
SELECT file_id, source_name,
       CASE WHEN missing IS NULL THEN 'unknown_source'
            WHEN records IS NULL THEN 'no_header'
            WHEN missing <> '' THEN 'missing_columns'
            WHEN records = 0 THEN 'no_records'
            ELSE 'ok' END AS status,
       coalesce(missing, '') AS missing_columns, coalesce(records, 0) AS record_count
FROM csv_drops LEFT JOIN sizes USING (file_id) LEFT JOIN gaps USING (file_id)
