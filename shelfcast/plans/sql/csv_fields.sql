-- Every field of every delivered file. The header is record 0.
WITH files AS (
    SELECT file_id, source_name,
           list_filter(string_split(replace(regexp_replace(csv_text, '^\x{FEFF}', ''), E'\r\n', E'\n'), E'\n'),
                       lambda line: line <> '') AS lines
    FROM csv_drops
), records AS (
    SELECT file_id, source_name, generate_subscripts(lines, 1) - 1 AS record_no,
           regexp_extract_all(',' || unnest(lines), ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1) AS fields
    FROM files
), quoted AS (
    SELECT file_id, source_name, record_no, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS raw
    FROM records
)
SELECT * EXCLUDE (raw),
       replace(regexp_extract(raw, '^"((?:[^"]|"")*)', 1), '""', '"')
           || regexp_replace(raw, '^"(?:[^"]|"")*"?', '') AS field
FROM quoted
