SELECT DISTINCT date,
       (isodow(date) - 1)::INTEGER AS day_of_week,
       (isodow(date) >= 6)::INTEGER AS is_weekend,
       (isodow(date) IN (1, 3, 6))::INTEGER AS is_replenishment_day,
       month(date)::INTEGER AS month,
       dayofyear(date)::INTEGER AS day_of_year,
       weekofyear(date)::INTEGER AS week_of_year
FROM item_day_demand
