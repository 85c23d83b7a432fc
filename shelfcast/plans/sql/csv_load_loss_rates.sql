SELECT file_id, record_no,
       TRY_CAST(cells[1] AS BIGINT) AS item_code,
       cells[2] AS item_name,
       TRY_CAST(cells[3] AS DOUBLE) AS loss_rate_pct
FROM csv_readable_records WHERE source_name = 'loss_rate'
