WITH quotes AS (
    SELECT item_code::VARCHAR AS item_code, date AS price_date, avg(DISTINCT price) AS wholesale_price
    FROM raw_figures WHERE source_name = 'wholesale' AND date IS NOT NULL AND price > 0 GROUP BY ALL
)
SELECT date, d.item_code, daily_demand_kg, price_date, wholesale_price,
       (date - price_date)::INTEGER AS price_age_days, avg_selling_price - wholesale_price AS margin_per_kg
FROM item_day_demand d ASOF LEFT JOIN quotes q ON d.item_code = q.item_code AND d.date >= q.price_date
