SELECT file_id, record_no,
       TRY_CAST(cells[1] AS DATE) AS sale_date,
       cells[2] AS sale_time,
       TRY_CAST(cells[3] AS BIGINT) AS item_code,
       TRY_CAST(cells[4] AS DOUBLE) AS quantity_kg,
       TRY_CAST(cells[5] AS DOUBLE) AS unit_price,
       cells[6] AS sale_or_return,
       cells[7] AS discount_flag
FROM csv_readable_records WHERE source_name = 'transactions'
