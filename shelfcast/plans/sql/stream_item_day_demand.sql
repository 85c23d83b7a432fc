SELECT * FROM item_day_demand
