SELECT item_code::VARCHAR AS item_code, count(*) AS affected_rows, min(date) AS first_date, max(date) AS last_date
FROM raw_figures ANTI JOIN item_master USING (item_code)
WHERE source_name = 'transactions' AND item_code IS NOT NULL
GROUP BY ALL
