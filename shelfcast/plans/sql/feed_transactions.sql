-- The cleaned transactions of both till feeds, with the raw date text and the first arrival.
WITH raw AS (
    SELECT 'till_records' AS feed, * FROM till_records
    UNION ALL BY NAME
    SELECT 'loyalty_till_records' AS feed, * FROM loyalty_till_records
), once AS (
    SELECT feed, sale_date, sale_time, item_code, sale_or_return, discount_flag,
           CASE WHEN isfinite(quantity_kg) THEN quantity_kg END AS quantity,
           CASE WHEN isfinite(unit_price) THEN unit_price END AS price,
           min(received_at) AS first_received_at
    FROM raw GROUP BY ALL
)
SELECT feed, sale_date, first_received_at,
       CASE WHEN strftime(try_strptime(sale_date, '%Y-%m-%d'), '%Y-%m-%d') = sale_date
            THEN TRY_CAST(sale_date AS DATE) END AS date,
       sale_time, once.item_code::VARCHAR AS item_code, quantity AS quantity_kg, price AS unit_price,
       lower(regexp_replace(sale_or_return, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS sale_or_return,
       discount_flag,
       if(m.category_code IS NULL, coalesce(m.item_name, 'Unknown'), m.item_name) AS item_name,
       coalesce(m.category_code::VARCHAR, 'UNKNOWN') AS category_code,
       if(m.category_code IS NULL, 'Unknown', m.category_name) AS category_name
FROM once LEFT JOIN item_master m ON m.item_code = once.item_code
