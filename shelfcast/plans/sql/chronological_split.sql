SELECT split_name, cutoff_date, count(*) AS row_count, count(DISTINCT item_code) AS item_count,
       min(date) AS first_date, max(date) AS last_date, round(sum(daily_demand_kg), 3) AS total_demand_kg
FROM split_rows GROUP BY ALL
