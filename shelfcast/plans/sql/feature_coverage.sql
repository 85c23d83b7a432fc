SELECT count(*) AS rows_in, count(m.date) AS rows_out, count(*) - count(m.date) AS rows_dropped,
       min(m.date) AS first_date, max(m.date) AS last_date
FROM item_day_demand d LEFT JOIN model_features m ON m.date = d.date AND m.item_code = d.item_code
