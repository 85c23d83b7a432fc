-- Every raw row of the four sources, reduced to its key and its readable date, amount and price.
WITH raw AS (
    SELECT 'transactions' AS source_name, item_code, sale_date AS day, quantity_kg AS amount, unit_price AS price,
           [sale_time, sale_or_return, discount_flag] AS texts
    FROM till_records
    UNION ALL BY NAME
    SELECT 'item_master' AS source_name, item_code, category_code FROM item_master
    UNION ALL BY NAME
    SELECT 'wholesale' AS source_name, item_code, price_date AS day, wholesale_price AS price FROM wholesale_prices
    UNION ALL BY NAME
    SELECT 'loss_rate' AS source_name, item_code,
           CASE WHEN regexp_full_match(trim(loss_rate_pct, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(loss_rate_pct AS DOUBLE) END AS amount
    FROM loss_rates
)
SELECT * REPLACE (CASE WHEN isfinite(amount) THEN amount END AS amount,
                  CASE WHEN isfinite(price) THEN price END AS price),
       CASE WHEN strftime(try_strptime(day, '%Y-%m-%d'), '%Y-%m-%d') = day
            THEN TRY_CAST(day AS DATE) END AS date
FROM raw
