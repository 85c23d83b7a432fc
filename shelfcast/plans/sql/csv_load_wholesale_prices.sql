SELECT file_id, record_no,
       TRY_CAST(cells[1] AS DATE) AS price_date,
       TRY_CAST(cells[2] AS BIGINT) AS item_code,
       TRY_CAST(cells[3] AS DOUBLE) AS wholesale_price
FROM csv_readable_records WHERE source_name = 'wholesale'
