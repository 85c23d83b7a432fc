SELECT s.source_name, count(r.source_name) AS row_count, count(DISTINCT item_code) AS distinct_items,
       row_count - count(DISTINCT (item_code, day, texts, if(texts IS NULL, NULL, [amount, price])))
                   FILTER (r.source_name IS NOT NULL) AS repeated_rows,
       if(s.source_name = 'item_master', count(DISTINCT category_code), NULL) AS distinct_categories,
       min(date) AS first_date, max(date) AS last_date,
       min(amount) AS min_amount, max(amount) AS max_amount,
       if(has_amount, count(*) FILTER (amount < 0), NULL) AS negative_amounts,
       if(has_amount, count(*) FILTER (amount = 0), NULL) AS zero_amounts,
       min(price) AS min_price, max(price) AS max_price,
       if(has_price, count(*) FILTER (price < 0), NULL) AS negative_prices,
       if(has_price, count(*) FILTER (price = 0), NULL) AS zero_prices
FROM (VALUES ('item_master', false, false), ('transactions', true, true), ('wholesale', false, true),
             ('loss_rate', true, false)) AS s(source_name, has_amount, has_price)
LEFT JOIN raw_figures r ON r.source_name = s.source_name
GROUP BY s.source_name, has_amount, has_price
