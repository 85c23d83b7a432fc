WITH run AS (
    SELECT CASE WHEN EXISTS (FROM missing_value_report WHERE row_count = 0) THEN 'empty_source'
                WHEN bool_or(sale_date <> '' AND date IS NULL) THEN 'bad_date'
                WHEN NOT (SELECT consistent FROM quantity_sign_check WHERE feed = 'till_records') THEN 'bad_sign'
                ELSE 'written' END AS status,
           (SELECT count(*) FROM till_records) AS raw_rows,
           count(*) AS cleaned_rows,
           (SELECT count(*) FROM till_records) - count(*) AS duplicates_removed,
           count(*) FILTER (category_code = 'UNKNOWN') AS unmatched_rows,
           count(DISTINCT item_code) FILTER (category_code = 'UNKNOWN') AS unmatched_items
    FROM feed_transactions WHERE feed = 'till_records'
), written AS (
    SELECT count(*) AS item_day_rows, count(DISTINCT item_code) AS distinct_items,
           min(date) AS first_date, max(date) AS last_date,
           count(*) FILTER (negative_net_demand_flag) AS negative_item_days,
           if(item_day_rows = 0, 0, round_even(100 * negative_item_days / item_day_rows, 3)) AS negative_pct
    FROM item_day_demand
)
SELECT * FROM run LEFT JOIN written ON status = 'written'
