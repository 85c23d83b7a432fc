SELECT record_id, sale_date, sale_time, item_code, quantity_kg, unit_price, sale_or_return, discount_flag,
       item_name, store_name, customer_segment
FROM loyalty_till_records
