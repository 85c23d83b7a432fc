-- The records of the loadable files, each as the list of its required values.
WITH cells AS (
    SELECT r.file_id, p.source_name, r.record_no, place, kind,
           nullif(if(kind = 'text', field, trim(field, ' ')), '') AS cell
    FROM (SELECT file_id, unnest(range(1, record_count + 1)) AS record_no
          FROM csv_structure_check WHERE status = 'ok') r
    JOIN csv_column_places p ON p.file_id = r.file_id
    LEFT JOIN csv_fields f ON (f.file_id, f.record_no, f.column_no) = (r.file_id, r.record_no, p.column_no)
), faults AS (
    SELECT file_id FROM cells
    WHERE CASE kind WHEN 'day' THEN strftime(try_strptime(cell, '%Y-%m-%d'), '%Y-%m-%d') IS DISTINCT FROM cell
                    WHEN 'code' THEN NOT regexp_full_match(cell, '[0-9]{1,18}')
                    WHEN 'number' THEN NOT regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?') END
)
SELECT file_id, source_name, record_no, list(cell ORDER BY place) AS cells
FROM cells ANTI JOIN faults USING (file_id)
GROUP BY ALL
