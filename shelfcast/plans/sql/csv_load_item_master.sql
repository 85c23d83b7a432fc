SELECT file_id, record_no,
       TRY_CAST(cells[1] AS BIGINT) AS item_code,
       cells[2] AS item_name,
       TRY_CAST(cells[3] AS BIGINT) AS category_code,
       cells[4] AS category_name
FROM csv_readable_records WHERE source_name = 'item_master'
